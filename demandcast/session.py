"""Where jobs keep the tables and checkpoints they own.

Jobs that write (landed lines, models, forecasts, tracking records, stream
checkpoints) put their output under the shared folder named by the session's
``spark.checkpoint.dir``. On a cluster that setting must point at shared
storage; nothing here falls back to a machine-local folder there.

Within that folder, state is grouped by the ``demandcast.namespace`` session
setting (``default`` when unset), so separate environments or trial runs can
share one checkpoint folder without seeing each other's state.
"""

from __future__ import annotations

import hashlib
import tempfile

from pyspark.sql import SparkSession

CHECKPOINT_DIR_CONF = "spark.checkpoint.dir"
NAMESPACE_CONF = "demandcast.namespace"

_LOCAL_ROOTS: dict[str, str] = {}


def work_root(spark: SparkSession) -> str:
    """The shared folder for job output, from ``spark.checkpoint.dir``.

    In local mode with the setting unset, one fresh folder is made per
    application and reused by every job of that application.
    """
    root = spark.conf.get(CHECKPOINT_DIR_CONF, None)
    if root:
        return root.rstrip("/")
    sc = spark.sparkContext
    if not sc.master.startswith("local"):
        raise RuntimeError(
            f"set {CHECKPOINT_DIR_CONF} to a folder on shared storage; "
            "jobs keep their tables and checkpoints there"
        )
    app = sc.applicationId
    if app not in _LOCAL_ROOTS:
        _LOCAL_ROOTS[app] = tempfile.mkdtemp(prefix="demandcast-")
    return _LOCAL_ROOTS[app]


def ensure_checkpoint_dir(spark: SparkSession) -> None:
    """Make ``DataFrame.checkpoint()`` write under the work root."""
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(f"{work_root(spark)}/rdd-checkpoints")


def job_dir(spark: SparkSession, job: str, *identity: object) -> str:
    """Folder for one job's output, keyed by what the job reads.

    ``identity`` names the inputs and parameters (for example the folder of
    tables and the training date), so two jobs over different inputs never
    share state, while a rerun over the same inputs and library version finds
    its earlier output.
    """
    from demandcast import __version__

    namespace = spark.conf.get(NAMESPACE_CONF, "default")
    # state written by another library version (other model, other checkpoint layout) is never reused
    parts = [__version__, *identity]
    digest = hashlib.sha1("|".join(str(part) for part in parts).encode()).hexdigest()[:16]
    return f"{work_root(spark)}/demandcast/{namespace}/{job}/{digest}"


_SHIPPED: set[str] = set()


def ship_package(spark: SparkSession) -> None:
    """Make this package importable by Python workers that run per-series code.

    In local mode the package is zipped once per application and added with
    ``addPyFile``, so the workers find it whatever the working directory. On
    a cluster, install the package on the executors or pass it to
    ``spark-submit --py-files``; nothing is shipped from here.
    """
    sc = spark.sparkContext
    if not sc.master.startswith("local") or sc.applicationId in _SHIPPED:
        return
    import zipfile
    from pathlib import Path

    package = Path(__file__).resolve().parent
    folder = Path(tempfile.mkdtemp(prefix="demandcast-pyfiles-"))
    archive = folder / "demandcast.zip"
    with zipfile.ZipFile(archive, "w", zipfile.ZIP_DEFLATED) as zf:
        for path in sorted(package.rglob("*.py")):
            zf.write(path, Path(package.name) / path.relative_to(package))
    sc.addPyFile(str(archive))
    _SHIPPED.add(sc.applicationId)

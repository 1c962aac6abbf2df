"""Session settings and shared work folders.

The JSON parse rule of the change topic (last duplicate key wins) is a
session setting in Spark, so every job that parses records calls
:func:`prepare` first.  Jobs that land tables or run streams write below the
folder the cluster names in ``spark.checkpoint.dir``.
"""

from __future__ import annotations

import tempfile
import uuid
import zipfile
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

# Settings the parse and time rules of this library depend on.
REQUIRED_CONF = {
    # Record text may repeat a key; like the source's JSON mapper, the last one wins.
    "spark.sql.variant.allowDuplicateKeys": "true",
    # Streams that remove copies keep an entry per event; RocksDB holds them outside the heap.
    "spark.sql.streaming.stateStore.providerClass": "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
}


def prepare(spark: SparkSession) -> SparkSession:
    """Apply the settings the parsers need, ship the package to executors, return the session."""
    for key, value in REQUIRED_CONF.items():
        if spark.conf.get(key, None) != value:
            spark.conf.set(key, value)
    ship_package(spark)
    return spark


_SHIPPED: set[str] = set()


def ship_package(spark: SparkSession) -> None:
    """Make ``tidelog`` importable in executor Python workers.

    Arrow-batched steps (the ordered scan, text normalisation) run library
    functions on executors.  When the package is not installed there, a zip of
    it is added to the context once, as ``spark-submit --py-files`` would.
    """
    try:
        sc = spark.sparkContext
    except Exception:
        # Spark Connect sessions ship code with their own artifact mechanism.
        return
    app = sc.applicationId
    if app in _SHIPPED:
        return
    package = Path(__file__).resolve().parent
    # One archive path per application: registering the same path again is a no-op for Spark.
    folder = Path(tempfile.gettempdir()) / f"tidelog-pkg-{''.join(ch if ch.isalnum() else '-' for ch in app)}"
    folder.mkdir(parents=True, exist_ok=True)
    archive = folder / "tidelog.zip"
    if not archive.exists():
        staging = folder / f"tidelog-{uuid.uuid4().hex[:8]}.zip"
        with zipfile.ZipFile(staging, "w", zipfile.ZIP_DEFLATED) as zf:
            for source in sorted(package.rglob("*.py")):
                zf.write(source, source.relative_to(package.parent).as_posix())
        staging.replace(archive)
    sc.addPyFile(str(archive))
    _SHIPPED.add(app)


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder for checkpoints and landed tables.

    Taken from ``spark.checkpoint.dir``.  Only a local-mode session without the
    setting gets a private folder of its own, as in tests; a cluster session
    must name a shared one.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    try:
        sc = spark.sparkContext
    except Exception:
        sc = None
    if sc is None:
        if not root:
            raise RuntimeError("set spark.checkpoint.dir to a folder all executors share")
        return root.rstrip("/")
    if not root:
        root = sc.getCheckpointDir()
    elif not sc.getCheckpointDir():
        sc.setCheckpointDir(root)
    if not root:
        master = sc.master
        if not master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a folder all executors share")
        root = tempfile.mkdtemp(prefix="tidelog-")
        spark.conf.set("spark.checkpoint.dir", root)
        sc.setCheckpointDir(root)
    return root.rstrip("/")


def work_folder(spark: SparkSession, name: str) -> str:
    """A fresh folder below the checkpoint root for one run of job ``name``."""
    return f"{checkpoint_root(spark)}/tidelog/{name}-{uuid.uuid4().hex[:12]}"


def materialize(df: DataFrame) -> DataFrame:
    """Write ``df`` once below the checkpoint root and return the written table.

    Used where a job reads one intermediate several times (an anti join against
    the same rebuilt table, a total next to a top list): each branch otherwise
    pushes its own filters into the shared plan, so Spark cannot reuse its
    shuffles and would recompute it per branch.  A lost executor then costs the
    tasks it ran, not the upstream scan, and each branch reads only its columns.
    """
    path = work_folder(df.sparkSession, "intermediate")
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)

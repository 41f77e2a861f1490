"""Session helpers: shared work folders and Hadoop file-system access.

Jobs that write files (staging, publishing, checkpoints) put them under the
shared folder named by ``spark.checkpoint.dir``, so that every executor of a
cluster sees the same files. Nothing here falls back to a machine-local
temporary folder: if the setting is missing, the caller must provide it.
"""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession

#: Settings a production session should carry; the jobs work without them but
#: rely on adaptive execution for partition sizing and skewed joins.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.optimizeSkewsInRebalancePartitions.enabled": "true",
    "spark.sql.execution.arrow.maxBytesPerBatch": str(64 * 1024 * 1024),
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
}


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder for checkpoints and job output, as the session names it."""
    sc = spark.sparkContext
    root = sc.getCheckpointDir()
    if root:
        # getCheckpointDir adds a per-application folder; use its parent share.
        return root.rsplit("/", 1)[0]
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; jobs need a shared folder for checkpoints and output"
        )
    sc.setCheckpointDir(root)
    return root


def new_work_dir(spark: SparkSession, job: str) -> str:
    """A fresh, unique folder under the shared root for one run of ``job``."""
    return f"{checkpoint_root(spark)}/sheetflow/{job}/{uuid.uuid4().hex}"


class HadoopFS:
    """Small wrapper over Hadoop's FileSystem for the driver-side file steps.

    Only metadata-sized work happens here (markers, renames, listings); data is
    always read and written by Spark tasks.
    """

    def __init__(self, spark: SparkSession, path: str):
        jvm = spark.sparkContext._jvm
        self._jvm = jvm
        self._conf = spark.sparkContext._jsc.hadoopConfiguration()
        self._fs = jvm.org.apache.hadoop.fs.Path(path).getFileSystem(self._conf)

    def _p(self, path: str):
        return self._jvm.org.apache.hadoop.fs.Path(path)

    def exists(self, path: str) -> bool:
        return bool(self._fs.exists(self._p(path)))

    def is_file(self, path: str) -> bool:
        return bool(self._fs.getFileStatus(self._p(path)).isFile())

    def qualified(self, path: str) -> str:
        """The path with its file system, as Spark's file sources name it."""
        return self._fs.makeQualified(self._p(path)).toString()

    def mkdirs(self, path: str) -> None:
        self._fs.mkdirs(self._p(path))

    def list_names(self, path: str) -> list[str]:
        if not self.exists(path):
            return []
        return sorted(s.getPath().getName() for s in self._fs.listStatus(self._p(path)))

    def write_text(self, path: str, text: str, overwrite: bool = False) -> None:
        out = self._fs.create(self._p(path), overwrite)
        try:
            out.write(bytearray(text.encode("utf-8")))
        finally:
            out.close()

    def read_text(self, path: str) -> str:
        stream = self._fs.open(self._p(path))
        reader = self._jvm.java.io.BufferedReader(self._jvm.java.io.InputStreamReader(stream, "UTF-8"))
        try:
            lines = []
            line = reader.readLine()
            while line is not None:
                lines.append(line)
                line = reader.readLine()
            return "\n".join(lines)
        finally:
            reader.close()

    def rename(self, src: str, dst: str) -> None:
        if not self._fs.rename(self._p(src), self._p(dst)):
            raise OSError(f"could not rename {src} to {dst}")

    def publish_text(self, path: str, text: str) -> None:
        """Write a file that others see whole or not at all; raises if ``path`` exists."""
        draft = f"{path}.{uuid.uuid4().hex}.draft"
        self.write_text(draft, text)
        context = self._jvm.org.apache.hadoop.fs.FileContext.getFileContext(self._p(path).toUri(), self._conf)
        rename = getattr(self._jvm.org.apache.hadoop.fs, "Options$Rename")
        options = self._jvm.java.lang.reflect.Array.newInstance(rename._java_lang_class, 0)
        context.rename(self._fs.makeQualified(self._p(draft)), self._fs.makeQualified(self._p(path)), options)

    def delete(self, path: str, recursive: bool = True) -> None:
        """Delete a path this job created itself in the same run."""
        self._fs.delete(self._p(path), recursive)

    def empty_files(self, folder: str, suffix: str) -> list[tuple[str, int]]:
        """``(path, modification millis)`` of the zero-length files under ``folder`` ending in ``suffix``.

        Walks the listing (metadata only, the same walk Spark's file index
        does) and keeps just the empty files.
        """
        found = []
        it = self._fs.listFiles(self._p(folder), True)
        while it.hasNext():
            st = it.next()
            if st.getLen() == 0 and st.getPath().getName().endswith(suffix):
                found.append((st.getPath().toString(), st.getModificationTime()))
        return found

    def glob(self, pattern: str) -> list[str]:
        statuses = self._fs.globStatus(self._p(pattern)) or []
        return sorted(s.getPath().toString() for s in statuses)

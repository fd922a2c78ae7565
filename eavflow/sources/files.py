"""Small text files of any store that Spark writes to, through Hadoop's file system API."""

from __future__ import annotations

import uuid

from py4j.protocol import Py4JJavaError
from pyspark.sql import SparkSession


class Files:
    """Files of the store that holds ``root``. Each is written once, whole, and never changed."""

    def __init__(self, spark: SparkSession, root: str):
        self._sc = spark.sparkContext
        self._hadoop = self._sc._jvm.org.apache.hadoop.fs
        self._conf = self._sc._jsc.hadoopConfiguration()
        self._fs = self._path(root).getFileSystem(self._conf)

    def _path(self, path: str):
        return self._hadoop.Path(path)

    def exists(self, path: str) -> bool:
        return self._fs.exists(self._path(path))

    def names(self, folder: str) -> list[str]:
        """Sorted names of what ``folder`` holds; none if it does not exist."""
        if not self.exists(folder):
            return []
        return sorted(s.getPath().getName() for s in self._fs.listStatus(self._path(folder)))

    def read(self, path: str) -> str:
        stream = self._fs.open(self._path(path))
        try:
            return self._sc._jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8")
        finally:
            stream.close()

    def create(self, path: str, text: str) -> bool:
        """Write ``text`` to ``path``, or return False if the file is there already.

        The file appears whole, by a rename that replaces nothing.
        """
        folder, _, name = path.rpartition("/")
        temporary, target = self._path(f"{folder}/.{name}-{uuid.uuid4().hex}"), self._path(path)
        stream = self._fs.create(temporary, False)
        stream.write(bytearray(text.encode()))
        stream.close()
        options = self._sc._gateway.new_array(self._hadoop.Options.Rename, 1)
        options[0] = self._hadoop.Options.Rename.NONE
        try:
            self._hadoop.FileContext.getFileContext(self._fs.getUri(), self._conf).rename(temporary, target, options)
            return True
        except Py4JJavaError:
            self._fs.delete(temporary, False)
            if self._fs.exists(target):
                return False
            raise

"""Named stages: persistent aliases for the silver directories a warehouse lists and loads from."""

import re

from pyspark.sql import SparkSession

from tillstone.errors import TillstoneError
from tillstone.sources.filesystem import HadoopFileSystem
from tillstone.sources.layers import ParquetLayer


class StageRegistry:
    """Stores one file per stage under ``root``, containing only the stage's location."""

    def __init__(self, spark: SparkSession, root: str) -> None:
        self.spark = spark
        self.root = root
        self._files = HadoopFileSystem(spark)

    def create(self, name: str, location: str) -> ParquetLayer:
        """Register a stage. Its location need not exist yet, but cannot be changed later."""
        stage = ParquetLayer(self.spark, location)
        if not self._files.exists(self._entry(name)):
            self._files.create(self._entry(name), stage.root)
        if (registered_location := self.open(name).root) != stage.root:
            raise TillstoneError(
                f"The stage {name} is already in use for {registered_location}"
            )
        return stage

    def open(self, name: str) -> ParquetLayer:
        """Return the layer for a registered stage. Its file listings are never cached."""
        if not self._files.exists(self._entry(name)):
            raise TillstoneError(f"There is no stage named {name}")
        return ParquetLayer(self.spark, self._files.read(self._entry(name)))

    def _entry(self, name: str) -> str:
        if not re.fullmatch(r"[A-Za-z]\w*", name, re.ASCII):
            raise TillstoneError(f"Not a usable name for a stage: {name!r}")
        return f"{self.root}/{name}"

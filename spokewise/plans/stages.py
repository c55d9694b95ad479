"""Stage checkpoints for resuming interrupted jobs."""

import json
import logging
from collections.abc import Callable

from pyspark.sql import SparkSession

from spokewise.sources import files

log = logging.getLogger(__name__)


class StageCheckpoints:
    """Store the result of each completed stage of a run as a small JSON file."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark, self.folder = spark, folder

    def is_finished(self, name: str) -> bool:
        return files.exists(self.spark, f"{self.folder}/{name}.json")

    def result(self, name: str):
        return json.loads(files.read_text(self.spark, f"{self.folder}/{name}.json"))

    def run(self, name: str, stage_fn: Callable) -> None:
        if self.is_finished(name):
            log.info("stage %s was finished before", name)
            return
        result = json.dumps(stage_fn(), indent=2, default=str)
        files.write_text(self.spark, f"{self.folder}/{name}.json", result)

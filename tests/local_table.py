"""A stand-in for a table, to call the functions that a job maps over its frames."""

from types import SimpleNamespace


class LocalTable:
    def __init__(self, *columns: str):
        self.columns = list(columns)
        self.sparkSession = SimpleNamespace(sparkContext=SimpleNamespace(broadcast=lambda value: SimpleNamespace(value=value)))

    def select(self, *columns):
        return self

    def mapInPandas(self, run, schema):
        """The mapped function itself."""
        return run

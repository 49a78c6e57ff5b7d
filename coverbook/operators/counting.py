"""Row counts collected as observed metrics of an existing job, avoiding an extra scan."""

from contextlib import suppress
from threading import Thread

from py4j.protocol import Py4JJavaError
from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F

PATIENCE_SECONDS = 10


class RowCounter:
    """Counts the rows of ``df`` that satisfy each named condition while an action runs.

    Run the action on :attr:`frame`, then call :meth:`counts`. Counts are exact in a job's final
    stage. Before a shuffle, rows are counted again if Spark recomputes a lost executor's tasks.
    """

    def __init__(self, df: DataFrame, **conditions: Column):
        self._source = df
        self._totals = [
            F.count_if(condition).alias(name) for name, condition in conditions.items()
        ]
        self._observation = Observation()
        self.frame = df.observe(self._observation, *self._totals)

    def counts(self) -> dict[str, int]:
        """Return the count per condition, running an extra job only if the observation was lost."""
        metrics = {}

        def fetch_metrics() -> None:
            # When AQE prunes an empty branch, it reports a metrics row that cannot be read.
            with suppress(Py4JJavaError):
                metrics.update(self._observation.get)

        # A busy cluster may drop the metrics event, so use a timeout to avoid blocking forever.
        fetch_thread = Thread(target=fetch_metrics, daemon=True)
        fetch_thread.start()
        fetch_thread.join(PATIENCE_SECONDS)
        return metrics or self._source.agg(*self._totals).first().asDict()

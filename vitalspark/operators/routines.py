"""Apply a user-defined pandas function to each series."""

from collections.abc import Callable, Iterator
from itertools import pairwise

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from vitalspark.operators.series import Series
from vitalspark.runtime import repartition_fixed

SeriesFunction = Callable[[pd.DataFrame], object]

IS_SERIES_START = "_opens_series"


def _rebatch_by_series(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    """Regroup sorted record batches into tables that end on a series boundary."""
    buffered = []
    for batch in batches:
        if len(starts := np.flatnonzero(batch[IS_SERIES_START])):
            yield pa.Table.from_batches([*buffered, batch.slice(0, starts[-1])])
            buffered = [batch.slice(starts[-1])]
        else:
            buffered.append(batch)
    if buffered:
        yield pa.Table.from_batches(buffered)


def _iter_series_dataframes(
    table: pa.Table, starts: np.ndarray
) -> Iterator[pd.DataFrame]:
    """Yield one pandas DataFrame per series.

    The table is converted in a single call, unless a null in one series could change the dtypes of the others.
    """
    bounds = pairwise([*starts.tolist(), len(table)])
    types_with_nulls = {column.type for column in table.columns if column.null_count}
    if types_with_nulls - {pa.float64(), pa.string()} or any(
        map(pa.types.is_nested, table.schema.types)
    ):
        return (table[start:end].to_pandas() for start, end in bounds)
    pdf = table.to_pandas()
    return (pdf.iloc[start:end].reset_index(drop=True) for start, end in bounds)


def map_series(
    df: DataFrame, series: Series, func: SeriesFunction, output_ddl: str
) -> DataFrame:
    """Call ``func`` once on each complete, sorted series, regardless of length. Returns the keys and output columns.

    ``output_ddl`` declares the output schema, e.g. ``"slope double"``. ``func`` returns a pandas DataFrame with
    those columns, or a single value if only one column is declared.

    Each series is loaded into the memory of one Python task, so select only the columns that ``func`` needs. If the
    whole series is not needed at once, ``series.apply_per_series`` avoids this limit. Short series are transferred to
    and from Python in batches, since a round trip per series would cost more than most functions take to run.
    """
    keys = list(series.keys)
    output_schema = StructType.fromDDL(output_ddl)
    schema = StructType([*(df.schema[key] for key in keys), *output_schema])
    output_types = [
        (field.name, field.type) for field in to_arrow_schema(output_schema)
    ]

    def apply_func(pdf: pd.DataFrame) -> list[pa.Array]:
        result = func(pdf)
        if not isinstance(result, pd.DataFrame):
            ((_, arrow_type),) = output_types
            return [pa.array([result], arrow_type, from_pandas=True)]
        return [
            pa.array(result[name].values, arrow_type, from_pandas=True)
            for name, arrow_type in output_types
        ]

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for table in filter(len, _rebatch_by_series(batches)):
            starts = np.flatnonzero(table[IS_SERIES_START])
            results = list(
                map(
                    apply_func,
                    _iter_series_dataframes(
                        table.drop_columns(IS_SERIES_START), starts
                    ),
                )
            )
            key_table = table.select(keys).take(
                np.repeat(starts, [len(result[0]) for result in results])
            )
            values = map(pa.chunked_array, zip(*results, strict=True))
            yield from pa.table(
                [*key_table.columns, *values], schema.names
            ).combine_chunks().to_batches()

    window = Window.partitionBy(*keys).orderBy(*map(F.asc_nulls_last, series.order))
    return (
        repartition_fixed(df, *keys)
        .withColumn(IS_SERIES_START, F.row_number().over(window) == 1)
        .mapInArrow(process_partition, schema)
    )


TREND_COLUMNS = "seq long, position long, slope double, residual double"


def linear_trend_routine(beats: pd.DataFrame) -> pd.DataFrame:
    """Return the least-squares slope and residuals of ``ibi`` against position, for use with ``map_series``."""
    position = np.arange(len(beats))
    ibi = beats["ibi"].to_numpy()
    x = position - position.mean()
    y = ibi - ibi.mean()
    slope = x @ y / (x @ x) if len(beats) > 1 else np.nan
    residual = y - np.nan_to_num(slope) * x
    trend = {
        "position": position,
        "slope": np.full(len(beats), slope),
        "residual": residual,
    }
    return pd.DataFrame({"seq": beats["seq"].to_numpy(), **trend}, copy=False)

"""Output handling for command results."""

from pyspark.sql import DataFrame

from repurchase.sources.tables import overwrite_table

PREVIEW_ROWS = 40


def write_or_show(df: DataFrame, output_path: str | None = None) -> None:
    """Overwrite `output_path` with `df` as Parquet, or show the first `PREVIEW_ROWS` rows if no path is given."""
    if output_path:
        overwrite_table(df, output_path)
    else:
        df.show(PREVIEW_ROWS, truncate=False)

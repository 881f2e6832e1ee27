"""Schemas and loader for the text tables in a data directory."""

from pyspark.sql import DataFrame, SparkSession

from flagfall.sources.tables import table_path

SCHEMAS = {
    "documents": "doc_id long, text string, lang string, source string, n_chars long",
    "benchmark": "item_id long, text string",
    "labels": "doc_id long, quality int, toxic int",
    "pages": "page_id long, url string, html string",
    "conversations": "conv_id long, turn long, role string, text string",
}


def load_table(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """Load a table and cast it to its schema in `SCHEMAS`, dropping any extra columns."""
    df = spark.read.parquet(table_path(data_dir, table))
    fields = (field.split() for field in SCHEMAS[table].split(", "))
    return df.select(
        *(df[name].cast(data_type).alias(name) for name, data_type in fields)
    )

"""Readers for the landed shop data and the market text feeds.

Order documents and list pages are read with declared schemas, so a field that
is missing from one file never changes the types downstream and nested fields
are pruned at the scan. Text feeds keep every column as a string; their row
order is captured at the scan (file, then row) because "first" means first in
file order for them and Spark has no row order of its own.
"""
from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, LongType, StringType, StructField, StructType, TimestampNTZType

def _struct(**fields) -> StructType:
    return StructType([StructField(name, kind) for name, kind in fields.items()])


_S, _L = StringType(), LongType()
_CODE_NAME = _struct(codigo=_S, nome=_S)
_LINE = _struct(nome=_S, preco_cheio=_S, preco_promocional=_S, preco_subtotal=_S, preco_venda=_S,
                produto=_S, produto_pai=_S, quantidade=_S)
_PAYMENT = _struct(id=_L, forma_pagamento=_CODE_NAME, valor=_S)
_SHIPMENT = _struct(id=_L, forma_envio=_CODE_NAME, valor=_S)
_ADDRESS = _struct(id=_L, nome=_S, cpf=_S, cep=_S, cidade=_S, estado=_S, logradouro=_S)

DOCUMENT_SCHEMA = _struct(
    numero=_L, data_criacao=_S, valor_desconto=_S, valor_envio=_S, valor_subtotal=_S, valor_total=_S,
    cliente=_struct(id=_L, resource_uri=_S), situacao=_CODE_NAME, itens=ArrayType(_LINE),
    pagamentos=ArrayType(_PAYMENT), envios=ArrayType(_SHIPMENT), endereco_entrega=_ADDRESS,
    received_at=TimestampNTZType(),
)
RETRY_SCHEMA = StructType(DOCUMENT_SCHEMA.fields + [StructField("tentativa", _L)])

_SUMMARY = _struct(numero=_L, resource_uri=_S, situacao_codigo=_S)
PAGE_SCHEMA = _struct(
    pagina=_L, fetched_at=TimestampNTZType(),
    meta=_struct(limit=_L, offset=_L, total_count=_L, next=_S),
    objects=ArrayType(_SUMMARY), results=ArrayType(_SUMMARY),
)


def table_path(tables_dir: str, name: str) -> str:
    """Location of a named table inside a folder of tables (one parquet file or folder each)."""
    return os.path.join(tables_dir, f"{name}.parquet")


def read_table(spark: SparkSession, tables_dir: str, name: str, schema: StructType | None = None) -> DataFrame:
    reader = spark.read.schema(schema) if schema is not None else spark.read
    return reader.parquet(table_path(tables_dir, name))


def scan_documents(spark: SparkSession, path: str, schema: StructType = DOCUMENT_SCHEMA,
                   fmt: str = "parquet") -> DataFrame:
    """Order documents as landed (parquet, or JSON lines / arrays), with the declared schema."""
    return spark.read.schema(schema).format(fmt).load(path)


def drop_failed_fetches(df: DataFrame, ignore: tuple[str, ...] = ()) -> DataFrame:
    """Leaves out rows whose every column (other than ``ignore``) is null: failed or empty fetches."""
    cols = [c for c in df.columns if c not in ignore]
    return df.where(F.greatest(*[F.col(c).isNotNull() for c in cols]) if len(cols) > 1
                    else F.col(cols[0]).isNotNull())


def scan_order_details(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The first extract's order documents, failed fetches left out, duplicates kept."""
    docs = read_table(spark, tables_dir, "order_details", DOCUMENT_SCHEMA)
    return drop_failed_fetches(docs)


def scan_order_retries(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Documents returned by retry rounds, each with its round number ``tentativa``."""
    return read_table(spark, tables_dir, "order_retries", RETRY_SCHEMA)


def pages_to_summaries(pages: DataFrame) -> DataFrame:
    """One summary row per element of a page's list: ``objects`` when non-empty, else ``results``.

    ``posicao`` is the 0-based position within that list; a page with neither
    list gives no rows, and envelope fields never become rows.
    """
    chosen = F.when(F.size(F.coalesce(F.col("objects"), F.array())) > 0, F.col("objects")).otherwise(
        F.col("results"))
    return (pages.select("pagina", F.posexplode(chosen).alias("posicao", "s"))
            .select("pagina", "posicao", "s.numero", "s.resource_uri", "s.situacao_codigo"))


def scan_order_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Landed list pages turned into order summary rows in listing order."""
    return pages_to_summaries(read_table(spark, tables_dir, "order_pages", PAGE_SCHEMA))


def scan_pages(spark: SparkSession, path: str, fmt: str = "json") -> DataFrame:
    """Order summary rows from list pages landed in any file format (JSON lines or arrays by
    default), read with the declared page schema."""
    return pages_to_summaries(spark.read.schema(PAGE_SCHEMA).format(fmt).load(path))


def scan_csv_strings(spark: SparkSession, path: str, multi_line: bool = False) -> DataFrame:
    """A CSV with a header, every column as text; doubled quotes escape, as spreadsheets write them.

    ``multi_line`` allows quoted newlines but stops Spark from splitting files.
    """
    return (spark.read.option("header", True).option("escape", '"')
            .option("multiLine", multi_line).option("inferSchema", False).csv(path))


def _quoted(name: str):
    return F.col("`" + name.replace("`", "``") + "`")


# Texts a spreadsheet export uses for a missing value, as pandas' CSV reader treats them.
NULL_TOKENS = ("", "#N/A", "#N/A N/A", "#NA", "-1.#IND", "-1.#QNAN", "-NaN", "-nan", "1.#IND", "1.#QNAN",
               "<NA>", "N/A", "NA", "NULL", "NaN", "None", "n/a", "nan", "null")


def null_tokens(df: DataFrame, tokens: tuple[str, ...] = NULL_TOKENS) -> DataFrame:
    """Turns missing-value tokens of a text table into nulls, column by column."""
    return df.select(*[F.when(_quoted(c).isin(*tokens), F.lit(None)).otherwise(_quoted(c)).alias(c)
                       for c in df.columns])


def with_csv_order(df: DataFrame, file_col: str = "_file", row_col: str = "_row") -> DataFrame:
    """File order for CSV scans, which have no row index: the file, the split's start offset and
    an id that rises within a split, taken at the scan."""
    order = F.struct(F.col("_metadata.file_block_start"), F.monotonically_increasing_id())
    return df.select(F.col("_metadata.file_path").alias(file_col), order.alias(row_col),
                     *[_quoted(c) for c in df.columns])


def with_file_order(df: DataFrame, file_col: str = "_file", row_col: str = "_row") -> DataFrame:
    """Adds the source file and the 0-based row index within it (parquet scans)."""
    return df.select(F.col("_metadata.file_path").alias(file_col),
                     F.col("_metadata.row_index").alias(row_col), *[_quoted(c) for c in df.columns])


def with_line_numbers(df: DataFrame, name: str = "linha") -> DataFrame:
    """Adds a 0-based line number in file order (files by name, then rows), without a global sort.

    Per-file row counts (one row per file, so bounded by the file listing) give
    each file's offset; every row then adds its offset to its row index. No row
    is moved between tasks except through that tiny broadcast.
    """
    ordered = with_file_order(df)
    sizes = ordered.groupBy("_file").agg((F.max("_row") + 1).alias("_n"))
    before = Window.orderBy("_file").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select("_file", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_offset"))
    return (ordered.join(F.broadcast(offsets), "_file")
            .select((F.col("_offset") + F.col("_row")).alias(name), "_file", "_row",
                    *[_quoted(c) for c in df.columns]))

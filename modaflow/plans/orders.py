"""Typed views of order documents: headers, lines, payments, shipments, addresses and the fact.

Input is a document table with one row per ``numero``. Lines, payments and
shipments are generated from the document row itself, so attaching order
columns to lines needs no join: the fact is two generators over one scan,
with no shuffle at all.
"""
from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from modaflow.functions import id_from_uri_regex, id_from_uri_tail, parse_decimal, parse_iso_timestamp
from modaflow.operators import non_empty_struct
from modaflow.sources.scans import DOCUMENT_SCHEMA

# Document columns each view reads, so a job can ask for only those.
HEADER_SOURCE = ["data_criacao", "valor_desconto", "valor_envio", "valor_subtotal", "valor_total", "cliente",
                 "situacao"]
LINE_SOURCE = ["itens"]
PAYMENT_SOURCE = ["pagamentos"]
SHIPMENT_SOURCE = ["envios"]
ADDRESS_SOURCE = ["endereco_entrega"]
FACT_SOURCE = HEADER_SOURCE + LINE_SOURCE + PAYMENT_SOURCE

FACT_COLUMNS = [
    "data_pedido", "id_pedido", "id_cliente", "id_produto", "nome_produto", "preco_produto",
    "qtd_produto", "valor_envio_pedido", "valor_subtotal_pedido", "valor_total_pedido",
    "situacao_pedido", "forma_pagamento",
]


def customer_id(cliente: str = "cliente") -> Column:
    """``cliente.id``, else the last segment of ``cliente.resource_uri`` as a number."""
    tail = id_from_uri_tail(F.col(f"{cliente}.resource_uri"))
    return F.coalesce(F.col(f"{cliente}.id"), tail.try_cast("bigint"))


def header_columns() -> list[Column]:
    return [
        F.col("numero").alias("id_pedido"),
        parse_iso_timestamp("data_criacao").alias("data_pedido"),
        parse_decimal("valor_desconto").alias("valor_desconto"),
        parse_decimal("valor_envio").alias("valor_envio"),
        parse_decimal("valor_subtotal").alias("valor_subtotal"),
        parse_decimal("valor_total").alias("valor_total"),
        customer_id().alias("id_cliente"),
        F.col("situacao.nome").alias("situacao_nome"),
    ]


def only_fields(array: str, *fields: str) -> Column:
    """An array of structs with just these fields, so that the scan reads, and deduplication moves, no others."""
    return F.arrays_zip(*(F.col(f"{array}.{field}") for field in fields)).alias(array)


def customer_and_time() -> list[Column]:
    """Customer and time of a document, for jobs that need no more of it."""
    return [customer_id().alias("id_cliente"), parse_iso_timestamp("data_criacao").alias("data_pedido")]


def fact_source() -> list[Column | str]:
    """What :func:`fact_order_items` reads of a document."""
    payments = F.transform("pagamentos.forma_pagamento.nome", lambda name: F.struct(F.struct(name.alias("nome")).alias("forma_pagamento")))
    return ["data_criacao", "valor_desconto", "valor_envio", "valor_subtotal", "valor_total",
            F.struct("cliente.id", "cliente.resource_uri").alias("cliente"), F.struct("situacao.nome").alias("situacao"),
            only_fields("itens", "produto", "nome", "preco_venda", "quantidade"), payments.alias("pagamentos")]


def order_headers(docs: DataFrame) -> DataFrame:
    """One typed header row per document."""
    return docs.select(*header_columns())


def order_lines(docs: DataFrame) -> DataFrame:
    """One typed row per order line with its 0-based position."""
    exploded = docs.select(F.col("numero").alias("id_pedido"),
                           F.posexplode("itens").alias("posicao", "it"))
    return exploded.select(
        "id_pedido", "posicao",
        F.col("it.nome").alias("nome_produto"),
        parse_decimal("it.preco_cheio").alias("preco_cheio"),
        parse_decimal("it.preco_promocional").alias("preco_promocional"),
        parse_decimal("it.preco_subtotal").alias("preco_subtotal"),
        parse_decimal("it.preco_venda").alias("preco_venda"),
        F.col("it.produto").alias("produto_filho"),
        F.col("it.produto_pai").alias("produto_pai"),
        parse_decimal("it.quantidade", 18, 3).alias("quantidade"),
    )


def order_payments(docs: DataFrame) -> DataFrame:
    """One row per payment with its 0-based position."""
    exploded = docs.select(F.col("numero").alias("id_pedido"),
                           F.posexplode("pagamentos").alias("posicao", "pg"))
    return exploded.select(
        "id_pedido", "posicao", F.col("pg.id").alias("id"),
        F.col("pg.forma_pagamento.codigo").alias("forma_pagamento_codigo"),
        F.col("pg.forma_pagamento.nome").alias("forma_pagamento_nome"),
        parse_decimal("pg.valor").alias("valor"),
    )


def order_shipments(docs: DataFrame) -> DataFrame:
    """One row per shipment with its 0-based position."""
    exploded = docs.select(F.col("numero").alias("id_pedido"),
                           F.posexplode("envios").alias("posicao", "en"))
    return exploded.select(
        "id_pedido", "posicao", F.col("en.id").alias("id"),
        F.col("en.forma_envio.nome").alias("forma_envio_nome"),
        parse_decimal("en.valor").alias("valor"),
    )


def delivery_addresses(docs: DataFrame) -> DataFrame:
    """One address row per document whose address has at least one non-null field."""
    schema = DOCUMENT_SCHEMA["endereco_entrega"].dataType
    return (docs.where(non_empty_struct("endereco_entrega", schema))
            .select(F.col("numero").alias("numero_pedido"), "endereco_entrega.*"))


def join_lines_orders(lines: DataFrame, headers: DataFrame) -> DataFrame:
    """Each line with its order's date, customer, status and totals, by a left join on the order.

    For lines and headers that come from separate tables; when both come from
    one document table, :func:`lines_with_order` does the same in one pass.
    """
    h = headers.select("id_pedido", "data_pedido", "id_cliente", "situacao_nome",
                       "valor_envio", "valor_subtotal", "valor_total")
    return (lines.join(h, "id_pedido", "left")
            .select("id_pedido", "posicao", "produto_filho", "quantidade", "data_pedido", "id_cliente",
                    "situacao_nome", "valor_envio", "valor_subtotal", "valor_total"))


def lines_with_order(docs: DataFrame) -> DataFrame:
    """Each line with its order's date, customer, status and totals.

    Documents are one per order, so the order columns ride along the line
    generator: the same rows as a left join of lines to headers, with no
    shuffle.
    """
    exploded = docs.select(*header_columns(), F.posexplode("itens").alias("posicao", "it"))
    return exploded.select(
        "id_pedido", "posicao", F.col("it.produto").alias("produto_filho"),
        parse_decimal("it.quantidade", 18, 3).alias("quantidade"), "data_pedido", "id_cliente",
        "situacao_nome", "valor_envio", "valor_subtotal", "valor_total")


def first_payment_method() -> Column:
    """Method name of the order's payment at position 0; null without payments."""
    return F.get(F.col("pagamentos.forma_pagamento.nome"), F.lit(0))


def lines_first_payment(docs: DataFrame) -> DataFrame:
    """Each line with ``forma_pagamento``, its order's :func:`first_payment_method`, in one pass over the documents."""
    return docs.select(F.col("numero").alias("id_pedido"), "forma_pagamento",
                       F.posexplode("itens").alias("posicao", "it")).select("id_pedido", "posicao", "forma_pagamento")


def payments_with_date(docs: DataFrame) -> DataFrame:
    """Every payment with its order's date (one pass over the documents)."""
    exploded = docs.select(parse_iso_timestamp("data_criacao").alias("data_pedido"),
                           F.explode("pagamentos").alias("pg"))
    return exploded.select("data_pedido", F.col("pg.forma_pagamento.nome").alias("forma_pagamento_nome"),
                           parse_decimal("pg.valor").alias("valor"))


def line_subtotal_sum() -> Column:
    """Sum of the lines' ``preco_subtotal`` as ``decimal(28,2)``; null when no line has a readable one."""
    values = F.array_compact(F.transform(F.coalesce(F.col("itens.preco_subtotal"), F.array()), lambda text: parse_decimal(text)))
    total = F.aggregate(values, F.lit(0).cast("decimal(28,2)"), lambda acc, v: (acc + v).cast("decimal(28,2)"))
    return F.when(F.size(values) > 0, total)


def fact_row_counts() -> list[Column]:
    """Date and subtotal of a document, and ``linhas``, how many rows it has in the fact.

    Lists are counted by one of their fields, so the scan reads no others.
    """
    lines, payments = (F.coalesce(F.when(F.col(name).isNotNull(), F.size(f"{name}.{field}")), F.lit(0))
                       for name, field in (("itens", "quantidade"), ("pagamentos", "id")))
    return [parse_iso_timestamp("data_criacao").alias("data_pedido"), parse_decimal("valor_subtotal").alias("valor_subtotal"),
            (lines * F.greatest(payments, F.lit(1))).alias("linhas")]


def sold_source() -> list[Column | str]:
    """What :func:`sold_lines` reads of a document."""
    times = F.greatest(F.coalesce(F.when(F.col("pagamentos").isNotNull(), F.size("pagamentos.id")), F.lit(0)), F.lit(1))
    return ["data_criacao", only_fields("itens", "produto", "nome", "preco_venda", "quantidade"), times.alias("vezes")]


def sold_lines(docs: DataFrame) -> DataFrame:
    """Date, product, price and quantity of every row of the order-line fact, for reports that need no more of it."""
    lines = docs.select(parse_iso_timestamp("data_criacao").alias("data_pedido"), "vezes", F.explode("itens").alias("it"))
    return lines.select(
        "data_pedido", id_from_uri_regex("it.produto").alias("id_produto"), F.col("it.nome").alias("nome_produto"),
        parse_decimal("it.preco_venda").alias("preco_produto"), parse_decimal("it.quantidade", 18, 3).alias("qtd_produto"),
        F.explode(F.sequence(F.lit(1), "vezes")).alias("vez")).drop("vez")


def fact_order_items(docs: DataFrame, fan_out: bool = True) -> DataFrame:
    """The order-line fact ``itens_pedidos``.

    With ``fan_out`` (the shop's definition) there is one row per line and
    payment, so an order paid twice doubles its lines; a line of an order
    without payments gives one row with a null method. Without ``fan_out``
    each line takes its order's first payment method. Orders without lines
    give no rows.
    """
    lines = docs.select(*header_columns(), "pagamentos", F.explode("itens").alias("it"))
    if fan_out:
        rows = lines.select("*", F.explode_outer("pagamentos").alias("pg"))
        method = F.col("pg.forma_pagamento.nome")
    else:
        rows = lines
        method = first_payment_method()
    return rows.select(
        "data_pedido", "id_pedido", "id_cliente",
        id_from_uri_regex("it.produto").alias("id_produto"),
        F.col("it.nome").alias("nome_produto"),
        parse_decimal("it.preco_venda").alias("preco_produto"),
        parse_decimal("it.quantidade", 18, 3).alias("qtd_produto"),
        F.col("valor_envio").alias("valor_envio_pedido"),
        F.col("valor_subtotal").alias("valor_subtotal_pedido"),
        F.col("valor_total").alias("valor_total_pedido"),
        F.col("situacao_nome").alias("situacao_pedido"),
        method.alias("forma_pagamento"),
    )

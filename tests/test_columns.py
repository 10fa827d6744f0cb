"""Hand-worked cases of the column rules."""
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from modaflow.functions import (
    category_first_word, date_from_parts, id_from_uri_regex, id_from_uri_tail, month_name_to_number,
    normalize_header, parse_brl, parse_iso_timestamp, sku_parts,
)


def one(spark, expr, value, ddl="v string"):
    return spark.createDataFrame([(value,)], ddl).select(expr.alias("r")).first()["r"]


@pytest.mark.parametrize("sku,base,colour,size", [
    ("V1", "V1", None, None),
    ("", "", None, None),
    ("V1-M", "V1", None, "m"),
    ("V1-Azul-Claro-GG", "V1", "Azul-Claro", "gg"),
    ("V1-azul", "V1", None, None),
    ("V1-azul-48", "V1", None, None),
    ("V1--p", "V1", "", "p"),
    ("V1-p-azul-m", "V1", None, "p"),
    ("V1-azul-38-x", "V1", "azul", "38"),
    ("38-azul", "38", None, None),
    ("V1-", "V1", None, None),
    (None, "", None, None),
])
def test_sku_parts(spark, sku, base, colour, size):
    r = one(spark, sku_parts(F.col("v")), sku)
    assert (r["base"], r["colour"], r["size"]) == (base, colour, size)


@pytest.mark.parametrize("text,expected", [
    ("R$ 1.234,56", Decimal("1234.56")), ("R$59,90", Decimal("59.90")), ("59,90", Decimal("59.90")),
    ("12.50", Decimal("1250.00")), ("-R$5,00", Decimal("-5.00")), ("-", None), ("", None), (None, None),
    ("sob consulta", None), ("R$ 1.234,56", Decimal("1234.56")), ("abc", None),
])
def test_parse_brl(spark, text, expected):
    assert one(spark, parse_brl("v"), text) == expected


@pytest.mark.parametrize("uri,expected", [
    ("/api/v1/cliente/42/", "42"), ("/api/v1/cliente/42", "42"), ("42", "42"), (None, None), ("/", ""),
])
def test_id_from_uri_tail(spark, uri, expected):
    assert one(spark, id_from_uri_tail("v"), uri) == expected


@pytest.mark.parametrize("uri,expected", [
    ("/api/v1/produto/77", 77), ("/api/v1/produto/77/", 77), ("/api/v1/outro/9", None),
    ("/api/v1/produto_variacao/9", None), (None, None), ("/api/v1/produto/x/produto/5", None),
    ("/api/v1/produto/99999999999999999999999", None),
])
def test_id_from_uri_regex(spark, uri, expected):
    assert one(spark, id_from_uri_regex("v"), uri) == expected


@pytest.mark.parametrize("name,expected", [
    ("Vestido Midi", "Vestido"), ("   Blusa  Lisa", "Blusa"), ("   ", None), ("", None), (None, None),
    (" Saia Longa", "Saia"), ("ÓCULOS escuros", "ÓCULOS"),
])
def test_category_first_word(spark, name, expected):
    assert one(spark, category_first_word("v"), name) == expected


@pytest.mark.parametrize("name,plain,folded", [
    ("Abril", "04", "04"), ("marco", "03", "03"), ("março", None, "03"), ("MARÇO", None, "03"),
    ("março", None, "03"), ("dezembro", "12", "12"), ("smarch", None, None), (None, None, None),
    (" maio", None, None),
])
def test_month_names(spark, name, plain, folded):
    assert one(spark, month_name_to_number("v"), name) == plain
    assert one(spark, month_name_to_number("v", fold=True), name) == folded


@pytest.mark.parametrize("y,m,d,expected", [
    ("2018", "02", "5", "2018-02-05"), ("2018", "02", "30", None), ("2018", None, "5", None),
    ("2020", "02", "29", "2020-02-29"), ("2021", "04", "31", None), ("x", "01", "01", None),
])
def test_date_from_parts(spark, y, m, d, expected):
    df = spark.createDataFrame([(y, m, d)], "y string, m string, d string")
    r = df.select(date_from_parts("y", "m", "d").cast("string").alias("r")).first()["r"]
    assert r == expected


@pytest.mark.parametrize("text,ok", [
    ("2023-05-14T13:45:12", True), ("2023-05-14T13:45:12.123456", True), ("2023-05-14", False),
    ("2023-13-14T13:45:12", False), ("ontem", False), (None, False),
])
def test_parse_iso_timestamp(spark, text, ok):
    assert (one(spark, parse_iso_timestamp("v"), text) is not None) == ok


@pytest.mark.parametrize("name,expected", [
    ("Situação Pedido", "situacao_pedido"), ("Price (BRL)", "price_brl"), ("Preço (R$)", "preco_r"),
    ("a - b", "a__b"), ("Nº Avaliações", "no_avaliacoes"), ("Mês", "mes"), ("price_brl", "price_brl"),
])
def test_normalize_header(name, expected):
    assert normalize_header(name) == expected


def test_parse_brl_strict(spark):
    from pyspark.errors import ArithmeticException, NumberFormatException, PySparkException
    ok = spark.createDataFrame([("R$ 1,00",), (None,), ("",)], "v string").select(parse_brl("v", strict=True))
    assert [r[0] for r in ok.collect()] == [Decimal("1.00"), None, None]
    bad = spark.createDataFrame([("sob consulta",)], "v string").select(parse_brl("v", strict=True))
    with pytest.raises((NumberFormatException, ArithmeticException, PySparkException)):
        bad.collect()


def test_month_names_with_any_accent(spark):
    from modaflow.functions import month_name_to_number
    names = ["marčo", "Jūlho", "agostő", "mar\u0063\u0327o", "MARÇO", "marzo"]
    found = spark.createDataFrame([(n,) for n in names], "mes string").select(month_name_to_number("mes", fold=True).alias("n")).collect()
    assert [row.n for row in found] == ["03", "07", "08", "03", "03", None]

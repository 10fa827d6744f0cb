"""Customer accounts that belong to one person."""
from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from modaflow.operators.components import connected_components


def account_keys(customers: DataFrame) -> DataFrame:
    """``(id, key)``: the digits of each account's CPFs and its e-mails in lower case without outer blanks; empty ones are none."""
    cpf = F.nullif(F.regexp_replace("cpf", "[^0-9]", ""), F.lit(""))
    email = F.nullif(F.lower(F.regexp_replace("email", r"(?U)^\s+|\s+$", "")), F.lit(""))
    keys = F.array(F.struct(F.lit("cpf").alias("kind"), cpf.alias("value")), F.struct(F.lit("email").alias("kind"), email.alias("value")))
    return customers.select("id", F.explode(keys).alias("key")).where("key.value IS NOT NULL").distinct()


def unify_accounts(customers: DataFrame) -> DataFrame:
    """``(id_cliente, id_grupo, contas)``: accounts linked by a shared CPF or e-mail, over chains of any length.

    Every account is linked to the smallest one with the same key, so a key that a million accounts share gives
    a million links, not all pairs. An account without links is its own group.
    """
    keys = account_keys(customers)
    shared = keys.groupBy("key").agg(F.min("id").alias("first"), F.count("*").alias("n")).where("n > 1")
    links = keys.join(shared, "key").select(F.col("id").alias("a"), F.col("first").alias("b"))
    groups = connected_components(links)
    sizes = groups.groupBy("component").agg(F.count("*").alias("contas"))
    found = groups.join(sizes, "component")
    ids = customers.select(F.col("id").alias("id_cliente")).distinct()
    return ids.join(found, F.col("id_cliente") == F.col("node"), "left").select(
        "id_cliente", F.coalesce("component", "id_cliente").alias("id_grupo"), F.coalesce("contas", F.lit(1).cast("bigint")).alias("contas"))

"""The customer dimension ``clientes``: customer records with the postcode, city and state
of the first delivery address that carries the same CPF."""
from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from modaflow.operators import first_by_order

CUSTOMER_COLUMNS = [
    "id_cliente", "nome_cliente", "cpf", "sexo", "data_nascimento", "email", "data_criacao",
    "cep_cliente", "cidade_cliente", "estado_cliente",
]


def first_address_per_cpf(addresses: DataFrame) -> DataFrame:
    """One address per CPF (exact text; all null CPFs form one group): the lowest order number's."""
    return first_by_order(addresses, ["cpf"], "numero_pedido",
                          ["numero_pedido", "id", "nome", "cep", "cidade", "estado", "logradouro"])


def customers_with_address(customers: DataFrame, first_addresses: DataFrame,
                           null_keys_match: bool = True) -> DataFrame:
    """Every customer record left-joined on CPF to its first address.

    With ``null_keys_match`` a customer without CPF takes the address of the
    first order without CPF, as the shop's pandas join did; otherwise a null
    CPF never matches, and such customers stay out of the join. The address side has one row per CPF, so the join never
    multiplies customers; a hot CPF (the null one) is a skewed probe key that
    adaptive execution splits.
    """
    a = first_addresses.select(F.col("cpf").alias("_cpf"), F.col("id").alias("id_endereco"),
                               F.col("nome").alias("nome_endereco"), "cep", "cidade", "estado")
    if null_keys_match:
        return customers.join(a, F.col("cpf").eqNullSafe(F.col("_cpf")), "left").drop("_cpf")
    found = customers.where("cpf IS NOT NULL").join(a, F.col("cpf") == F.col("_cpf"), "left").drop("_cpf")
    return found.unionByName(customers.where("cpf IS NULL"), allowMissingColumns=True)


def dim_customers(customers: DataFrame, addresses: DataFrame, null_keys_match: bool = True) -> DataFrame:
    """Builds ``clientes``; identical output rows collapse to one."""
    joined = customers_with_address(customers, first_address_per_cpf(addresses), null_keys_match)
    return joined.select(
        F.col("id").alias("id_cliente"), F.col("nome").alias("nome_cliente"), "cpf", "sexo",
        "data_nascimento", "email", "data_criacao", F.col("cep").alias("cep_cliente"),
        F.col("cidade").alias("cidade_cliente"), F.col("estado").alias("estado_cliente"),
    ).distinct()

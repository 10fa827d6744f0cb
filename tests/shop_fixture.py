"""Small landed shop inputs built by the tests, written as parquet tables in a scratch folder.

All names, CPFs and amounts are made up for the tests.
"""
from __future__ import annotations

from modaflow.sources.scans import DOCUMENT_SCHEMA, PAGE_SCHEMA, RETRY_SCHEMA

CUSTOMER_DDL = ("id bigint, nome string, cpf string, sexo string, email string, data_nascimento string, "
                "data_criacao string, resource_uri string, pagina bigint, posicao bigint")
PRODUCT_DDL = ("id bigint, nome string, tipo string, sku string, removido boolean, resource_uri string, "
               "pai string, pagina bigint, posicao bigint")
PRICE_DDL = "id bigint, produto string, cheio string, promocional string, custo string, pagina bigint, posicao bigint"


def line(product_uri, qty, price="10.00", subtotal=None):
    return {"nome": f"item {product_uri}", "preco_cheio": price, "preco_promocional": None,
            "preco_subtotal": subtotal or price, "preco_venda": price, "produto": product_uri,
            "produto_pai": None, "quantidade": f"{qty}.000"}


def pay(name):
    return {"id": 1, "forma_pagamento": {"codigo": name.lower(), "nome": name}, "valor": "1.00"}


def doc(numero, date, subtotal, lines, payments, address, customer=100):
    return {
        "numero": numero, "data_criacao": date, "valor_desconto": "0.00", "valor_envio": "5.00",
        "valor_subtotal": subtotal, "valor_total": subtotal, "cliente": {"id": customer,
                                                                          "resource_uri": f"/api/v1/cliente/{customer}"},
        "situacao": {"codigo": "ok", "nome": "Entregue"}, "itens": lines, "pagamentos": payments, "envios": [],
        "endereco_entrega": address, "received_at": None,
    }


def address(cpf, city):
    return {"id": 9, "nome": "Ana", "cpf": cpf, "cep": "01001000", "cidade": city, "estado": "SP",
            "logradouro": "Rua A"}


P = "/api/v1/produto/"
DOCS = {
    1: doc(1, "2024-01-10T10:00:00", "100.00", [line(P + "11", 1), line(P + "12", 2)], [pay("Pix"), pay("Boleto")],
           address("A", "Santos")),
    2: doc(2, "2024-01-20T10:00:00.5", "50.00", [line(P + "11", 3)], [], address("A", "Recife")),
    3: doc(3, "2024-02-05T10:00:00", "70.00", [], [pay("Pix")], address(None, "Natal")),
    4: doc(4, "2024-02-06T10:00:00", "30.00", [line("/api/v1/outro/9", 1)], [pay("Pix")], None),
    5: doc(5, "2024-02-07T10:00:00", "10.00", [line(P + "12", 1)], [pay("Pix")], address("B", "Olinda")),
}

NULL_DOC = {f.name: None for f in DOCUMENT_SCHEMA.fields}


def summary(numero, uri=None):
    return {"numero": numero, "resource_uri": uri if uri is not None else f"/api/v1/pedido/{numero}",
            "situacao_codigo": "ok"}


def write_shop_tables(spark, folder: str) -> str:
    pages = [
        {"pagina": 1, "fetched_at": None, "meta": {"limit": 20, "offset": 0, "total_count": 6, "next": None},
         "objects": [summary(1), summary(2), summary(3), summary(None), summary(4), summary(5)], "results": None},
        {"pagina": 2, "fetched_at": None, "meta": {"limit": 20, "offset": 20, "total_count": 6, "next": None},
         "objects": [], "results": [summary(3), summary(None, "")]},
        {"pagina": 3, "fetched_at": None, "meta": {"limit": 20, "offset": 40, "total_count": 6, "next": None},
         "objects": None, "results": None},
    ]
    spark.createDataFrame(pages, PAGE_SCHEMA).write.mode("overwrite").parquet(f"{folder}/order_pages.parquet")
    details = [DOCS[1], DOCS[2], DOCS[2], DOCS[3], DOCS[4], NULL_DOC]
    spark.createDataFrame(details, DOCUMENT_SCHEMA).write.mode("overwrite").parquet(
        f"{folder}/order_details.parquet")
    retries = [dict(DOCS[4], tentativa=1), dict(NULL_DOC, tentativa=1), dict(DOCS[5], tentativa=2),
               dict(DOCS[5], tentativa=3)]
    spark.createDataFrame(retries, RETRY_SCHEMA).write.mode("overwrite").parquet(f"{folder}/order_retries.parquet")
    customers = [
        (1, "Cliente Um", "A", "F", None, None, "2020-01-01T00:00:00", "/api/v1/cliente/1", 1, 0),
        (1, "Cliente Um", "A", "F", None, None, "2020-01-01T00:00:00", "/api/v1/cliente/1", 1, 1),
        (2, "Cliente Dois", "B", "M", None, None, "2020-01-01T00:00:00", "/api/v1/cliente/2", 1, 2),
        (3, "Cliente Tres", None, None, None, None, "2020-01-01T00:00:00", "/api/v1/cliente/3", 1, 3),
        (4, "Cliente Quatro", "C", "", None, None, "2020-01-01T00:00:00", "/api/v1/cliente/4", 1, 4),
    ]
    spark.createDataFrame(customers, CUSTOMER_DDL).write.mode("overwrite").parquet(f"{folder}/shop_customers.parquet")
    products = [
        (1, "Vestido Midi", "atributo", "V1", False, P + "1", None, 1, 0),
        (2, None, "atributo_opcao", "V1-Azul-M", False, P + "2", P + "1", 1, 1),
        (3, None, "atributo_opcao", "V1-Azul-M", False, P + "3", P + "1", 1, 2),
        (4, "Blusa DUPLICADO", "atributo", "B1", False, P + "4", None, 1, 3),
        (5, "Saia", "normal", "S1", False, P + "5", None, 1, 4),
        (6, None, None, None, True, P + "6", None, 1, 5),
        (7, None, None, None, False, P + "7", None, 1, 6),
        (8, "Vestido Midi", "atributo", "V2", False, P + "8", None, 2, 0),
    ]
    spark.createDataFrame(products, PRODUCT_DDL).write.mode("overwrite").parquet(f"{folder}/shop_products.parquet")
    prices = [
        (50, P + "1", "100.00", None, None, 1, 0),
        (51, P + "2", None, "80.0", None, 1, 1),
        (52, P + "8", "120.00", "90.00", None, 1, 2),
    ]
    spark.createDataFrame(prices, PRICE_DDL).write.mode("overwrite").parquet(f"{folder}/product_prices.parquet")
    return folder

"""The market loaders also run on the feeds as CSV text, with spreadsheet headers and quoting."""
import csv
from decimal import Decimal

from modaflow.plans.market import competitor_prices, market_orders
from modaflow.functions import normalize_headers
from modaflow.sources import null_tokens, scan_csv_strings, with_csv_order


def test_competitor_csv(spark, scratch_dir):
    path = f"{scratch_dir}/competitor.csv"
    # Made-up catalogue rows: a quoted comma, a doubled quote and missing-value tokens.
    with open(path, "w", newline="", encoding="utf-8") as fh:
        w = csv.writer(fh)
        w.writerow(["SKU", "Nome do Produto", "Categoria", "Price (BRL)", "Nº Avaliações"])
        w.writerow(["a1", 'Vestido "Midi", longo', "Vestido", "R$ 1.234,56", "12"])
        w.writerow(["a2", "Saia", "Saia", "sob consulta", "NA"])
        w.writerow(["a3", "Blusa", "Blusa", "R$ 59,90", ""])
    df = competitor_prices(null_tokens(scan_csv_strings(spark, path)))
    assert df.columns == ["sku", "nome_do_produto", "categoria", "price_brl", "no_avaliacoes"]
    got = {r["sku"]: (r["nome_do_produto"], r["price_brl"], r["no_avaliacoes"]) for r in df.collect()}
    assert got == {
        "a1": ('Vestido "Midi", longo', Decimal("1234.56"), "12"),
        "a2": ("Saia", None, None),
        "a3": ("Blusa", Decimal("59.90"), None),
    }


def test_market_csv_first_values_follow_file_order(spark, scratch_dir):
    path = f"{scratch_dir}/lines.csv"
    header = ["ID Pedido", "ID Cliente", "ID Produto", "Situação Pedido", "Ano", "Mês", "Dia",
              "Estado Cliente", "Cidade Cliente", "Soma de Preço Real", "Soma de Preço Frete Real"]
    # Made-up marketplace lines; order o1 spans non-adjacent lines and its first city is missing.
    rows = [
        ["o1", "c1", "p1", "delivered", "2021", "Março", "5", "SP", "", "R$ 10,00", "R$ 1,00"],
        ["o2", "c2", "p2", "Delivered", "2021", "abril", "31", "RJ", "Rio", "R$ 5,00", "-"],
        ["o1", "c9", "p3", "DELIVERED", "2021", "marco", "6", "MG", "Santos", "R$ 2,50", ""],
        ["o3", "c3", "p4", "delivered ", "2021", "maio", "1", "BA", "Salvador", "R$ 1,00", ""],
    ]
    with open(path, "w", newline="", encoding="utf-8") as fh:
        w = csv.writer(fh)
        w.writerow(header)
        w.writerows(rows)
    lines = normalize_headers(with_csv_order(null_tokens(scan_csv_strings(spark, path))))
    got = {r["id_pedido"]: r for r in market_orders(lines).collect()}
    assert set(got) == {"o1", "o2"}
    o1 = got["o1"]
    assert (o1["id_cliente"], o1["estado"], o1["cidade"]) == ("c1", "SP", "Santos")
    assert str(o1["data_pedido"]) == "2021-03-06"  # 'Março' is unknown without folding
    assert o1["valor_total"] == Decimal("12.50") and o1["qtd_itens"] == 2
    assert got["o2"]["data_pedido"] is None and got["o2"]["frete_total"] == Decimal("0.00")
    folded = {r["id_pedido"]: r for r in market_orders(lines, fold_months=True).collect()}
    assert str(folded["o1"]["data_pedido"]) == "2021-03-05"


def test_load_replaces_both_facts_from_files_with_line_breaks(spark, scratch_dir):
    from modaflow import jobs
    orders, prices = f"{scratch_dir}/orders.csv", f"{scratch_dir}/prices.csv"
    # Made-up feeds: a city and a title hold a line break, "NA" stands for a missing customer.
    with open(orders, "w", newline="", encoding="utf-8") as fh:
        w = csv.writer(fh)
        w.writerow(["id_pedido", "id_cliente", "id_produto", "situacao_pedido", "ano", "mes", "dia", "estado_cliente", "cidade_cliente",
                    "soma_de_preco_real", "soma_de_preco_frete_real"])
        w.writerow(["o1", "NA", "p1", "delivered", "2021", "abril", "5", "SP", "São\nPaulo", "R$ 10,00", "1,00"])
        w.writerow(["o1", "c2", "p1", "delivered", "2021", "abril", "5", "SP", "Santos", "R$ 2,50", ""])
        w.writerow(["o2", "c3", "p1", "shipped", "2021", "abril", "5", "SP", "Santos", "R$ 9,00", ""])
    with open(prices, "w", newline="", encoding="utf-8") as fh:
        csv.writer(fh).writerows([["sku", "nome_do_produto", "price_brl"], ["a", 'Saia "midi",\nlonga', "59,90"], ["b", "Blusa", "sob consulta"]])
    for _ in range(2):
        totals = {r.tabela: (r.linhas, r.valor) for r in jobs.load_market_feeds(spark, orders, prices).collect()}
        assert totals == {"pedidos_mercado": (1, Decimal("12.50")), "precos_concorrente": (2, Decimal("59.90"))}
    order = spark.table("dw.fato_pedidos_marketplace").first()
    assert (order.id_cliente, order.cidade) == ("c2", "São\nPaulo")
    assert {r.nome_do_produto for r in spark.table("dw.fato_precos_concorrente").collect()} == {'Saia "midi",\nlonga', "Blusa"}

"""Named jobs: each takes ``(spark, tables_dir)`` and returns a DataFrame.

``tables_dir`` is a folder holding the landed inputs as parquet tables
(``order_details``, ``order_pages``, ``shop_products``, ...). Jobs that write
(warehouse tables, landing folders, logs) write under the session's warehouse
folder, keyed by a tag of ``tables_dir`` where outputs of different inputs
must not mix, and return what they wrote, read back.
"""
from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from modaflow.functions import (
    category_first_word, id_from_uri_regex, id_from_uri_tail, normalize_headers, parse_decimal,
    parse_iso_timestamp,
)
from modaflow.operators import count_rows, first_by_order, multiset_equal, union_batches
from modaflow.plans import accounts as acc
from modaflow.plans import baskets as bk
from modaflow.plans import customers as cust
from modaflow.plans import dashboard as db
from modaflow.plans import forecasting as fc
from modaflow.plans import market as mk
from modaflow.plans import offers as of
from modaflow.plans import orders as od
from modaflow.plans import products as pr
from modaflow.plans import reconcile as rc
from modaflow.plans import repeat_purchase as rp
from modaflow.plans import retention as rt
from modaflow.plans import sales as sl
from modaflow.plans.cities import compare_cities
from modaflow.plans.erasure import erase_stored_customers
from modaflow.plans.late_orders import merge_late_documents
from modaflow.plans.links import missing_links
from modaflow.plans.recommendations import purchased_models, recommend_products as _recommend
from modaflow.plans.refresh import nightly_refresh
from modaflow.operators.forecast import forecast_components as _components
from modaflow.operators.forecast import forecast_fit as _fit
from modaflow.operators.forecast import forecast_predict as _predict
from modaflow.sources import (
    append_table, checkpoint_root, land_json_blocks, materialize, null_tokens, read_json_blocks, read_table, replace_table,
    scan_csv_strings, scan_order_details, scan_order_pages, scan_order_retries, stage_tables, warehouse_root, with_csv_order,
    with_file_order, with_line_numbers,
)
from modaflow.sources.scans import DOCUMENT_SCHEMA, table_path
from modaflow.sources.sinks import path_exists, source_tag
from modaflow.streaming import INSERT_SCHEMA, read_stream, run_insert_audit_log, run_inserts_per_order
from modaflow.streaming.daily_sales import latest_daily_sales, run_daily_sales
from modaflow.streaming.inserts import feed_number, read_latest_per_order, register_log


# ---------------------------------------------------------------- inputs

def _landed(spark, tables_dir):
    """The first extract with failed fetches, for steps that only take rows with an order number.
    Telling failed fetches apart would read every column."""
    return read_table(spark, tables_dir, "order_details", DOCUMENT_SCHEMA)


def documents(spark: SparkSession, tables_dir: str, columns: list[str | Column] | None = None,
              deduplicate: bool = True) -> DataFrame:
    """The reconciled order documents, one per order number: the first extract plus the first
    retry round that returned each missing listed order. ``columns`` limits what is read;
    ``deduplicate=False`` keeps landed copies."""
    details = _landed(spark, tables_dir)
    retries = scan_order_retries(spark, tables_dir)
    rounds = rc.reconcile(scan_order_pages(spark, tables_dir), details, retries)
    return rc.reconciled_documents(details, retries, rounds, columns, deduplicate)


def _fact(spark, tables_dir, fan_out=True):
    return od.fact_order_items(documents(spark, tables_dir, od.fact_source()), fan_out)


def _sold(spark, tables_dir):
    return od.sold_lines(documents(spark, tables_dir, od.sold_source()))


def _products(spark, tables_dir):
    return read_table(spark, tables_dir, "shop_products")


def _prices(spark, tables_dir):
    return read_table(spark, tables_dir, "product_prices")


def _customers(spark, tables_dir):
    return read_table(spark, tables_dir, "shop_customers")


def _dim_products(spark, tables_dir):
    return pr.dim_products(_products(spark, tables_dir), _prices(spark, tables_dir))


def _market_lines(spark, tables_dir, numbered=True):
    raw = read_table(spark, tables_dir, "market_order_lines")
    ordered = with_line_numbers(raw) if numbered else with_file_order(raw)
    return normalize_headers(ordered)


def _competitor(spark, tables_dir):
    return mk.competitor_prices(read_table(spark, tables_dir, "competitor_prices"))


def _work(spark, tables_dir, what):
    return f"{warehouse_root(spark)}/_work/{what}_{source_tag(tables_dir)}"


# ---------------------------------------------------------------- landing and reconciliation

def scan_order_pages_job(spark, tables_dir):
    """Order summary rows of the landed list pages, in listing order."""
    return scan_order_pages(spark, tables_dir)


def scan_order_details_job(spark, tables_dir):
    """The first extract's order documents as landed, failed fetches left out."""
    return scan_order_details(spark, tables_dir)


def valid_order_summaries(spark, tables_dir):
    """Summaries that can be fetched or counted: with an order number or a non-empty URI."""
    return rc.valid_summaries(scan_order_pages(spark, tables_dir))


def distinct_listed_orders(spark, tables_dir):
    """The set of order numbers the listing announces."""
    return rc.listed_orders(scan_order_pages(spark, tables_dir))


def missing_order_details(spark, tables_dir):
    """Listed order numbers without a document in the first extract."""
    return rc.missing_details(scan_order_pages(spark, tables_dir), _landed(spark, tables_dir))


def retry_worklist(spark, tables_dir):
    """Summary rows of the orders still missing, to be fetched again."""
    summaries = scan_order_pages(spark, tables_dir)
    return rc.retry_worklist(summaries, rc.missing_details(summaries, _landed(spark, tables_dir)))


def union_detail_batches(spark, tables_dir):
    """The first extract and every retry batch as one document table, duplicates kept."""
    details = read_table(spark, tables_dir, "order_details", DOCUMENT_SCHEMA)
    return union_batches(details.withColumn("tentativa", F.lit(None).cast("bigint")),
                         scan_order_retries(spark, tables_dir))


def reconcile_order_details(spark, tables_dir):
    """Round per listed order; writes the reconciled documents and the still-missing orders."""
    details = _landed(spark, tables_dir)
    retries = scan_order_retries(spark, tables_dir)
    work = _work(spark, tables_dir, "reconcile")
    rounds = rc.reconcile(scan_order_pages(spark, tables_dir), details, retries)
    rounds.write.mode("overwrite").parquet(f"{work}/rodadas")
    rounds = spark.read.parquet(f"{work}/rodadas")
    rc.reconciled_documents(details, retries, rounds).write.mode("overwrite").parquet(f"{work}/documentos")
    replace_table(rounds.where(F.col("rodada").isNull()).select("numero"), "pedidos_faltantes")
    return rounds


def land_order_blocks(spark, tables_dir):
    """Lands the documents as JSON-lines files of at most 500 records and reads them back."""
    path = _work(spark, tables_dir, "landing")
    land_json_blocks(scan_order_details(spark, tables_dir), path, 500)
    return read_json_blocks(spark, path, DOCUMENT_SCHEMA).select("numero")


def landing_duplicates(spark, tables_dir):
    """Validation: order numbers landed more than once across the extract and the retries."""
    return sl.landing_duplicates(read_table(spark, tables_dir, "order_details", DOCUMENT_SCHEMA),
                                 scan_order_retries(spark, tables_dir))


def landing_row_counts(spark, tables_dir):
    """Monitoring: row counts of everything collected from the shop."""
    retries = scan_order_retries(spark, tables_dir).where(F.col("numero").isNotNull())
    return count_rows([
        ("resumos", scan_order_pages(spark, tables_dir)),
        ("detalhes", scan_order_details(spark, tables_dir)),
        ("retentativas", retries),
        ("clientes", _customers(spark, tables_dir)),
        ("produtos", _products(spark, tables_dir)),
        ("precos", _prices(spark, tables_dir)),
    ])


# ---------------------------------------------------------------- order views

def order_headers(spark, tables_dir):
    """One typed header row per reconciled order: date, amounts, customer, status."""
    return od.order_headers(documents(spark, tables_dir, od.HEADER_SOURCE))


def order_lines(spark, tables_dir):
    """One typed row per order line, with its position in the order."""
    return od.order_lines(documents(spark, tables_dir, od.LINE_SOURCE))


def order_payments(spark, tables_dir):
    """One row per payment, with its position in the order."""
    return od.order_payments(documents(spark, tables_dir, od.PAYMENT_SOURCE))


def order_shipments(spark, tables_dir):
    """One row per shipment, with its position in the order."""
    return od.order_shipments(documents(spark, tables_dir, od.SHIPMENT_SOURCE))


def delivery_addresses(spark, tables_dir):
    """One delivery address per order that has one."""
    return od.delivery_addresses(documents(spark, tables_dir, od.ADDRESS_SOURCE))


def lines_with_order(spark, tables_dir):
    """Each order line with its order's date, customer, status and totals."""
    return od.lines_with_order(documents(spark, tables_dir, od.HEADER_SOURCE + [od.only_fields("itens", "produto", "quantidade")]))


def lines_first_payment(spark, tables_dir):
    """Each order line with the method of its order's first payment."""
    columns = [od.only_fields("itens", "produto"), od.first_payment_method().alias("forma_pagamento")]
    return od.lines_first_payment(documents(spark, tables_dir, columns))


def customer_id_from_uri(spark, tables_dir):
    """The customer id text at the tail of each order's customer URI."""
    return documents(spark, tables_dir, ["cliente"]).select(
        F.col("numero").alias("id_pedido"), F.col("cliente.resource_uri").alias("resource_uri"),
        id_from_uri_tail("cliente.resource_uri").alias("id_cliente_uri"))


def product_id_from_uri(spark, tables_dir):
    """The numeric product id of each order line, from its product URI."""
    docs = documents(spark, tables_dir, [F.col("itens.produto").alias("produtos")])
    return docs.select(F.col("numero").alias("id_pedido"), F.posexplode("produtos").alias("posicao", "uri")).select(
        "id_pedido", "posicao", id_from_uri_regex("uri").alias("id_produto"))


def order_amount_check(spark, tables_dir):
    """Orders failing the amount checks, written as a quarantine table."""
    docs = documents(spark, tables_dir, od.HEADER_SOURCE + [od.line_subtotal_sum().alias("soma_itens")])
    orders = docs.select(*od.header_columns(), "soma_itens")
    failing = sl.order_amount_check(orders)
    return replace_table(failing, "quarentena_valores_pedido")


# ---------------------------------------------------------------- customers

def _first_addresses(spark, tables_dir):
    # The first address per CPF is a minimum over order numbers: landed copies of an order
    # cannot change it, so the documents need no deduplication shuffle here.
    docs = documents(spark, tables_dir, od.ADDRESS_SOURCE, deduplicate=False)
    return cust.first_address_per_cpf(od.delivery_addresses(docs))


def first_address_per_cpf(spark, tables_dir):
    """One delivery address per CPF: the one of the lowest order number."""
    first = _first_addresses(spark, tables_dir)
    return first.select("cpf", "numero_pedido", "cep", "cidade", "estado")


def customers_with_address(spark, tables_dir):
    """Every customer record with the first address of its CPF (null CPFs match)."""
    first = _first_addresses(spark, tables_dir)
    joined = cust.customers_with_address(_customers(spark, tables_dir), first)
    return joined.select("pagina", "posicao", "id", F.col("nome").alias("nome_cliente"), "cpf",
                         "id_endereco", "nome_endereco", "cep", "cidade", "estado")


def _dim_customers(spark, tables_dir, null_keys_match=True):
    docs = documents(spark, tables_dir, od.ADDRESS_SOURCE, deduplicate=False)
    return cust.dim_customers(_customers(spark, tables_dir), od.delivery_addresses(docs), null_keys_match)


def build_customer_dimension(spark, tables_dir):
    """Builds and replaces the customer table clientes."""
    return replace_table(_dim_customers(spark, tables_dir), "clientes")


def customers_strict_null_cpf(spark, tables_dir):
    """The customer table where a missing CPF never matches an address."""
    return _dim_customers(spark, tables_dir, null_keys_match=False)


def customers_by_state(spark, tables_dir):
    """Customers and customer rows per delivery state of the customer table."""
    return sl.customers_by_state(_dim_customers(spark, tables_dir))


def customer_order_summary(spark, tables_dir):
    """Per customer: orders, first and last order time, total ordered value."""
    columns = od.customer_and_time() + [parse_decimal("valor_total").alias("valor_total")]
    return sl.customer_order_summary(documents(spark, tables_dir, columns))


def unify_customer_accounts(spark, tables_dir):
    """Accounts of one person, linked by a shared CPF or e-mail over chains of any length."""
    return acc.unify_accounts(_customers(spark, tables_dir))


def customer_cohort_retention(spark, tables_dir):
    """Share of the customers won in each month who order again in later months."""
    return rt.cohort_retention(documents(spark, tables_dir, od.customer_and_time()))


def score_customers_rfm(spark, tables_dir):
    """Scores of every customer for recency, frequency and value of their orders."""
    columns = od.customer_and_time() + [parse_decimal("valor_total").alias("valor_total")]
    return rt.score_rfm(documents(spark, tables_dir, columns))


def score_repeat_purchase(spark, tables_dir):
    """Each customer's chance to order again within 90 days; ``avaliacao_recompra`` tells how well held-out customers are ranked."""
    scores, report = rp.score_repeat_purchase(documents(spark, tables_dir, od.customer_and_time()))
    replace_table(report, "avaliacao_recompra")
    return scores


def recommend_products(spark, tables_dir):
    """Five products for each customer that they have not bought; ``avaliacao_recomendacoes`` compares such advice with best-sellers."""
    orders = documents(spark, tables_dir, [od.customer_and_time()[0], purchased_models().alias("modelos")])
    removed = _products(spark, tables_dir).where("removido").select(F.col("id").alias("modelo"))
    found, report = _recommend(orders, removed)
    replace_table(report, "avaliacao_recomendacoes")
    return found


# ---------------------------------------------------------------- products

def split_sku(spark, tables_dir):
    """Each product's SKU split into base, colour and size."""
    return pr.split_sku(_products(spark, tables_dir)).select(
        "id", "sku", "todos_sku", "cor_estampa", "numero_tamanho")


def base_products(spark, tables_dir):
    """Distinct base SKUs with their names, from products without colour and size."""
    return pr.base_products(pr.split_sku(_products(spark, tables_dir))).select("todos_sku", "nome_produto")


def inherit_parent_names(spark, tables_dir):
    """Each product with its own name, or else its base product's name."""
    split = pr.split_sku(_products(spark, tables_dir))
    return pr.inherit_parent_names(split, pr.base_products(split)).select("id", "todos_sku", "nome_produto")


def products_with_prices(spark, tables_dir):
    """Each product with the list and promotional prices of its price records."""
    return pr.attach_prices(_products(spark, tables_dir), _prices(spark, tables_dir)).select(
        "id", "preco_cheio", "preco_promocional")


def fill_prices_by_name(spark, tables_dir):
    """Missing prices filled with the first known price of a product of the same name."""
    priced = pr.attach_prices(_products(spark, tables_dir), _prices(spark, tables_dir))
    order = F.struct(F.struct("pagina", "posicao"), F.col("_price_ord"))
    return pr.fill_prices_by_name(priced, "nome", order).select("id", "nome", "preco_cheio", "preco_promocional")


def first_product_per_sku(spark, tables_dir):
    """The first catalogue record of each SKU."""
    products = _products(spark, tables_dir).withColumn("sku", F.coalesce(F.col("sku"), F.lit("")))
    return first_by_order(products, ["sku"], F.struct("pagina", "posicao"), ["id"])


def drop_catalog_junk(spark, tables_dir):
    """Catalogue records left after removing simple-type, duplicated and draft products."""
    return pr.drop_catalog_junk(_products(spark, tables_dir)).select("id")


def product_category(spark, tables_dir):
    """Each product's category: the first word of its name."""
    return _products(spark, tables_dir).select("id", category_first_word("nome").alias("categoria"))


def conflicting_price_records(spark, tables_dir):
    """Validation: products whose landed price records disagree."""
    return pr.conflicting_price_records(_prices(spark, tables_dir))


def product_price_history(spark, tables_dir):
    """List and promotional price changes of each product across its price records."""
    return pr.price_history(_prices(spark, tables_dir))


def build_product_dimension(spark, tables_dir):
    """Builds and replaces the product table produtos."""
    return replace_table(_dim_products(spark, tables_dir), "produtos")


# ---------------------------------------------------------------- fact and sales

def build_order_items_fact(spark, tables_dir):
    """Builds and replaces the order-line fact itens_pedidos (one row per line and payment)."""
    return replace_table(_fact(spark, tables_dir), "itens_pedidos")


def order_items_single_payment(spark, tables_dir):
    """Builds the order-line fact with one row per line and the first payment method."""
    return replace_table(_fact(spark, tables_dir, fan_out=False), "itens_pedidos_pagamento_unico")


def monthly_revenue(spark, tables_dir):
    """Net revenue per month as the forecast reads it (order subtotal over fact rows)."""
    return sl.monthly_order_revenue(documents(spark, tables_dir, od.fact_row_counts()))


def monthly_revenue_per_order(spark, tables_dir):
    """Net revenue per month counting each order's subtotal once."""
    return sl.monthly_order_revenue(documents(spark, tables_dir, od.fact_row_counts()), grain="order")


def product_units(spark, tables_dir):
    """Units sold and a name for every product of the fact."""
    return sl.product_units(_sold(spark, tables_dir))


def top_selling_products(spark, tables_dir):
    """The five products with most units sold."""
    return sl.top_products(_sold(spark, tables_dir), 5)


def top_products_by_category(spark, tables_dir):
    """The five best sellers of each category."""
    return sl.top_products_by_category(sl.product_units(_sold(spark, tables_dir)),
                                       _dim_products(spark, tables_dir), 5)


def units_by_product_month(spark, tables_dir):
    """Units and fact rows per product and month."""
    return sl.units_by_product_month(_sold(spark, tables_dir))


def revenue_by_category_month(spark, tables_dir):
    """Line revenue and units per product category and month."""
    return sl.revenue_by_category_month(_sold(spark, tables_dir), _dim_products(spark, tables_dir))


def revenue_by_payment_method(spark, tables_dir):
    """Amount paid per payment method and month, each payment once."""
    docs = documents(spark, tables_dir, ["data_criacao", od.only_fields("pagamentos", "forma_pagamento", "valor")])
    return sl.revenue_by_payment_method(od.payments_with_date(docs))


def revenue_by_state_month(spark, tables_dir):
    """Order revenue and shipping per delivery state and month, each order once."""
    docs = documents(spark, tables_dir, od.HEADER_SOURCE + [F.col("endereco_entrega.estado").alias("estado")])
    orders = docs.select(*od.header_columns(), "estado")
    return sl.revenue_by_state_month(orders)


def repeat_customer_gaps(spark, tables_dir):
    """Customers with two or more orders: first and second order time and the days between."""
    orders = documents(spark, tables_dir, od.customer_and_time())
    return sl.repeat_customer_gaps(orders.withColumnRenamed("numero", "id_pedido"))


def products_bought_together(spark, tables_dir):
    """Pairs of products bought in the same order, with their lift over chance."""
    baskets = documents(spark, tables_dir, [bk.product_ids().alias("produtos")])
    return bk.bought_together(baskets.where(F.size("produtos") > 0).select("produtos"))


def size_mix_by_category(spark, tables_dir):
    """Units sold of each size and their share of the product category."""
    return sl.size_mix_by_category(_fact(spark, tables_dir, fan_out=False), _dim_products(spark, tables_dir))


def merge_late_orders(spark, tables_dir, table="itens_pedidos"):
    """Adds the orders that only retry rounds returned to the stored fact; reports each month before and after."""
    details, retries = _landed(spark, tables_dir), scan_order_retries(spark, tables_dir)
    rounds = rc.reconcile(scan_order_pages(spark, tables_dir), details, retries)
    late = rc.reconciled_documents(details.limit(0), retries, rounds, od.FACT_SOURCE)
    return merge_late_documents(spark, late, table, _work(spark, tables_dir, "late_orders"))


def sales_dashboard_cube(spark, tables_dir):
    """Builds and replaces ``painel_vendas``: sales by month, delivery state and category, with all subtotals."""
    return replace_table(db.sales_cube(documents(spark, tables_dir, db.cube_source()), _dim_products(spark, tables_dir)), "painel_vendas")


# ---------------------------------------------------------------- warehouse hand-off

def store_order_documents(spark, tables_dir):
    """Builds and replaces ``documentos``, the reconciled order documents as landed."""
    return replace_table(documents(spark, tables_dir), "documentos")


def erase_customers(spark, requests):
    """Erases the customers in ``requests`` (``id_cliente``) from ``documentos``, ``clientes`` and ``itens_pedidos``; sales stay as they are."""
    return erase_stored_customers(spark, requests, f"{warehouse_root(spark)}/_work/erasure")


def stage_shop_tables(spark, tables_dir):
    """Stages the three shop tables, reads them back and checks the round trip."""
    def built():
        # Each table reads only its own part of the documents.
        return {"clientes": _dim_customers(spark, tables_dir), "produtos": _dim_products(spark, tables_dir), "itens_pedidos": _fact(spark, tables_dir)}
    staged = stage_tables(built(), _work(spark, tables_dir, "stage"))
    fresh = built()
    rows = [(name, staged[name].count(), multiset_equal(fresh[name], staged[name])) for name in staged]
    return spark.createDataFrame(rows, "tabela string, linhas bigint, igual boolean")


def nightly_shop_refresh(spark, tables_dir):
    """The daily full refresh; returns the load counts."""
    return nightly_refresh(
        spark, scan_order_pages(spark, tables_dir), scan_order_details(spark, tables_dir),
        scan_order_retries(spark, tables_dir), _customers(spark, tables_dir), _products(spark, tables_dir),
        _prices(spark, tables_dir), _work(spark, tables_dir, "refresh"))


def check_warehouse_links(spark, tables_dir):
    """Loads the three shop tables, then lists customers and products that order lines refer to but the tables lack."""
    customers, products = build_customer_dimension(spark, tables_dir), build_product_dimension(spark, tables_dir)
    return missing_links(build_order_items_fact(spark, tables_dir),
                         {"clientes": (customers, "id_cliente"), "produtos": (products, "id_produto")})


# ---------------------------------------------------------------- market feeds

def normalize_csv_headers(spark, tables_dir):
    """Original and normalized column names of the two market feeds."""
    named = {t: read_table(spark, tables_dir, t).columns for t in ("market_order_lines", "competitor_prices")}
    return spark.createDataFrame(mk.header_table(named),
                                 "tabela string, posicao int, original string, normalizado string")


def parse_brl_amounts(spark, tables_dir):
    """Value and freight of each marketplace line, read from Brazilian money text."""
    return mk.amounts(_market_lines(spark, tables_dir))


def market_amount_errors(spark, tables_dir):
    """Validation: money texts that cannot be read, also written as a side table."""
    return replace_table(mk.amount_errors(_market_lines(spark, tables_dir)), "dw.erros_valores_marketplace")


def month_name_numbers(spark, tables_dir):
    """Each month name found in the marketplace lines with its two-digit number."""
    return mk.month_numbers(read_table(spark, tables_dir, "market_order_lines"))


def market_order_dates(spark, tables_dir):
    """The order date of each marketplace line."""
    return mk.line_dates(_market_lines(spark, tables_dir))


def delivered_market_lines(spark, tables_dir):
    """Line numbers of the delivered marketplace lines."""
    return _market_lines(spark, tables_dir).where(mk.is_delivered()).select("linha")


def _market_orders(spark, tables_dir, fold=False):
    return mk.market_orders(_market_lines(spark, tables_dir, numbered=False), fold)


def load_market_orders(spark, tables_dir):
    """Builds and replaces the delivered marketplace order fact."""
    return replace_table(_market_orders(spark, tables_dir), "dw.fato_pedidos_marketplace")


def market_orders_folded_months(spark, tables_dir):
    """The delivered marketplace orders with accent-insensitive month names."""
    return _market_orders(spark, tables_dir, fold=True)


def market_revenue_by_state_month(spark, tables_dir):
    """Delivered marketplace orders, value and freight per state and month."""
    return mk.market_revenue_by_state_month(_market_orders(spark, tables_dir))


def orders_by_state_status(spark, tables_dir):
    """Marketplace orders per state and status, with each status's share of the state's orders."""
    return mk.orders_by_state_status(_market_lines(spark, tables_dir, numbered=False))


def load_competitor_prices(spark, tables_dir):
    """Builds and replaces the competitor price fact."""
    return replace_table(_competitor(spark, tables_dir), "dw.fato_precos_concorrente")


def load_market_feeds(spark, orders_csv, prices_csv):
    """Loads both market feeds from CSV files, replaces their facts and reports rows and control totals.

    Quoted fields may hold line breaks, so each file is read by one task: feeds should land in several files.
    """
    lines, offers = (null_tokens(scan_csv_strings(spark, path, multi_line=True)) for path in (orders_csv, prices_csv))
    orders = replace_table(mk.market_orders(normalize_headers(with_csv_order(lines))), "dw.fato_pedidos_marketplace")
    prices = replace_table(mk.competitor_prices(offers), "dw.fato_precos_concorrente")
    return mk.control_totals({"pedidos_mercado": (orders, "valor_total"), "precos_concorrente": (prices, "price_brl")})


def competitor_price_by_category(spark, tables_dir):
    """Competitor price level per category."""
    return mk.competitor_price_by_category(_competitor(spark, tables_dir))


def shop_vs_competitor_prices(spark, tables_dir):
    """Shop against competitor mean price in each category both sell."""
    return mk.shop_vs_competitor(_dim_products(spark, tables_dir), _competitor(spark, tables_dir))


def price_against_similar_offers(spark, tables_dir):
    """Each product's list price among the competitor offers with a similar title."""
    return of.price_among_offers(_dim_products(spark, tables_dir), _competitor(spark, tables_dir))


def shop_vs_market_by_city(spark, tables_dir):
    """Orders of the shop and the marketplace per city; an index below 1 shows where the shop is weak."""
    places = [F.col(f"endereco_entrega.{name}").alias(name) for name in ("estado", "cidade")]
    return compare_cities(documents(spark, tables_dir, places), _market_orders(spark, tables_dir))


# ---------------------------------------------------------------- forecasts

def forecast_series(spark, tables_dir):
    """The monthly series the shop forecast is fitted on."""
    return fc.forecast_series(monthly_revenue(spark, tables_dir))


def forecast_calendar(spark, tables_dir):
    """History months plus the next six month-ends."""
    return fc.forecast_calendar(forecast_series(spark, tables_dir))


def forecast_fit(spark, tables_dir):
    """The fitted forecast model of the shop revenue series."""
    return _fit(forecast_series(spark, tables_dir))


def forecast_predict(spark, tables_dir):
    """Point forecast and 80% interval for every calendar date."""
    series = materialize(forecast_series(spark, tables_dir))
    out = _predict(_fit(series), fc.forecast_calendar(series))
    return out.select("ds", "yhat", "yhat_lower", "yhat_upper")


def forecast_components(spark, tables_dir):
    """Trend and yearly parts of the forecast."""
    series = materialize(forecast_series(spark, tables_dir))
    return _components(_fit(series), fc.forecast_calendar(series))


def forecast_backtest(spark, tables_dir):
    """Errors of a forecast of the last six months from the earlier ones."""
    return fc.backtest(forecast_series(spark, tables_dir))


def _category_series(spark, tables_dir):
    by_month = sl.revenue_by_category_month(_sold(spark, tables_dir), _dim_products(spark, tables_dir))
    by_month = by_month.where(F.col("categoria").isNotNull() & F.col("ano").isNotNull())
    return by_month.select("categoria", F.make_date("ano", "mes", F.lit(1)).alias("ds"),
                           F.col("receita").cast("double").alias("y"))


def forecast_accuracy_by_category(spark, tables_dir):
    """Six-month hold-out errors of the category revenue forecasts, every category at once."""
    return fc.backtest(_category_series(spark, tables_dir), ["categoria"])


def _shop_revenue_forecast(spark, tables_dir, anchor):
    return fc.revenue_forecast_table(forecast_series(spark, tables_dir), anchor=anchor)


def monthly_revenue_forecast(spark, tables_dir):
    """This run's forecast, also appended to ``tabela_previsao`` (reruns repeat dates)."""
    out = _shop_revenue_forecast(spark, tables_dir, "month_end")
    path = _work(spark, tables_dir, "forecast_run")
    out.write.mode("overwrite").parquet(path)
    run = spark.read.parquet(path)
    append_table(run, "tabela_previsao")
    return run


def revenue_forecast_month_starts(spark, tables_dir):
    """The shop revenue forecast with its future dates on month starts."""
    return _shop_revenue_forecast(spark, tables_dir, "month_start")


def revenue_forecast_by_category(spark, tables_dir):
    """Monthly line revenue forecast for every product category at once."""
    return fc.revenue_forecast_table(_category_series(spark, tables_dir), ["categoria"],
                                     names=("data", "previsao", "inferior", "superior"))


def _state_series(spark, tables_dir):
    docs = documents(spark, tables_dir, ["data_criacao", "valor_subtotal", F.col("endereco_entrega.estado").alias("estado")])
    orders = docs.where(F.col("estado").isNotNull()).select(
        "estado",
                         parse_iso_timestamp("data_criacao").alias("data_pedido"),
                         parse_decimal("valor_subtotal").alias("valor_subtotal"))
    return fc.monthly_series(orders, "data_pedido", "valor_subtotal", ["estado"])


def revenue_forecast_by_state(spark, tables_dir):
    """Monthly order revenue forecast for every delivery state at once."""
    return fc.revenue_forecast_table(_state_series(spark, tables_dir), ["estado"],
                                     names=("data", "previsao", "inferior", "superior"))


def forecast_accuracy_by_state(spark, tables_dir):
    """Six-month hold-out errors of the per-state order revenue forecasts, every state at once."""
    return fc.backtest(_state_series(spark, tables_dir), ["estado"])


def market_revenue_forecast(spark, tables_dir):
    """Monthly delivered marketplace revenue forecast."""
    orders = _market_orders(spark, tables_dir)
    series = fc.monthly_series(orders, "data_pedido", "valor_total")
    return fc.revenue_forecast_table(series, names=("data", "previsao", "inferior", "superior"))


# ---------------------------------------------------------------- streams

def _stream_paths(spark, tables_dir, what):
    """Output folder and checkpoint of a stream job. The checkpoint is keyed by both the input and
    the output location: a checkpoint belongs to its sink, so a new output never resumes an old one."""
    out = f"{warehouse_root(spark)}/_streams/{what}_{source_tag(tables_dir)}"
    return out, f"{checkpoint_root(spark)}/{what}_{source_tag(tables_dir, out)}"


def _feed(spark, tables_dir, name, schema):
    """A landed table as a stream: the folder ``name`` itself, or the single file of that name."""
    path = table_path(tables_dir, name)
    hpath = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    if hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).getFileStatus(hpath).isDirectory():
        return read_stream(spark, path, schema, max_files_per_trigger=200)
    return read_stream(spark, tables_dir, schema, f"{name}.parquet")


def order_insert_audit_log(spark, tables_dir):
    """Drains the insert feed into the table ``log_pedidos``, which keeps the rows of all feeds, and returns this feed's."""
    root, tag = f"{warehouse_root(spark)}/log_pedidos", source_tag(tables_dir)
    number = feed_number(spark, root, tag)
    feed = f"{number}-{tag}"
    run_insert_audit_log(_feed(spark, tables_dir, "order_inserts", INSERT_SCHEMA), f"{root}/feed={feed}",
                         f"{checkpoint_root(spark)}/log_pedidos_{source_tag(tables_dir, root)}", number)
    return register_log(spark, "log_pedidos", root).where(F.col("feed") == feed).drop("feed", "batch")


def streaming_inserts_per_order(spark, tables_dir):
    """Running inserted rows, batches and latest insert time per order, from the insert stream."""
    out, checkpoint = _stream_paths(spark, tables_dir, "insercoes_por_pedido")
    stream = _feed(spark, tables_dir, "order_inserts", INSERT_SCHEMA)
    run_inserts_per_order(stream, out, checkpoint)
    if not path_exists(spark, out):  # a feed that never had a row
        return spark.createDataFrame([], "id_pedido bigint, linhas bigint, lotes bigint, ultimo timestamp_ntz")
    return read_latest_per_order(spark, out)


def live_daily_sales(spark, tables_dir):
    """Orders and net revenue per day in ``vendas_diarias``, brought up to date with the documents landed since the last run."""
    out, checkpoint = _stream_paths(spark, tables_dir, "vendas_diarias")
    run_daily_sales(_feed(spark, tables_dir, "order_details", DOCUMENT_SCHEMA), out, checkpoint, "vendas_diarias")
    return latest_daily_sales(spark, out)

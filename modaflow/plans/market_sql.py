"""Reference SQL (DuckDB) for the market-feed jobs; tests compare each job with its constant.

Line numbers follow the scan order of the single feed file.
"""
from modaflow.plans.products_sql import DIM_CTE


def _brl(col: str) -> str:
    return (f"TRY_CAST(NULLIF(replace(regexp_replace(replace(regexp_replace({col}, 'R\\$', '', 'g'), '.', ''), "
            f"'[\\s\\p{{Z}}]+', '', 'g'), ',', '.'), '') AS DECIMAL(18,2))")


def _month(col: str) -> str:
    return (f"CASE {col} WHEN 'janeiro' THEN '01' WHEN 'fevereiro' THEN '02' WHEN 'marco' THEN '03' "
            "WHEN 'abril' THEN '04' WHEN 'maio' THEN '05' WHEN 'junho' THEN '06' WHEN 'julho' THEN '07' "
            "WHEN 'agosto' THEN '08' WHEN 'setembro' THEN '09' WHEN 'outubro' THEN '10' "
            "WHEN 'novembro' THEN '11' WHEN 'dezembro' THEN '12' END")


def _date(month_expr: str) -> str:
    y, m, d = "TRY_CAST(ano AS INTEGER)", f"TRY_CAST({month_expr} AS INTEGER)", "TRY_CAST(dia AS INTEGER)"
    return (f"CASE WHEN {y} BETWEEN 1 AND 9999 AND {m} BETWEEN 1 AND 12 AND {d} BETWEEN 1 AND 31 "
            f"THEN TRY_CAST(lpad(CAST({y} AS VARCHAR), 4, '0') || '-' || lpad(CAST({m} AS VARCHAR), 2, '0') || '-' "
            f"|| lpad(CAST({d} AS VARCHAR), 2, '0') AS DATE) END")


_LINES = "lines AS (SELECT row_number() OVER () - 1 AS linha, * FROM market_order_lines)"

_FOLD = "regexp_replace(strip_accents(lower(mes)), '\\p{M}+', '', 'g')"


def _orders(month_key: str) -> str:
    return f"""{_LINES},
typed AS (
  SELECT linha, id_pedido, id_cliente, id_produto, {_date(_month(month_key))} AS data_pedido,
         estado_cliente AS estado, cidade_cliente AS cidade, {_brl('soma_de_preco_real')} AS valor,
         {_brl('soma_de_preco_frete_real')} AS frete
  FROM lines WHERE lower(situacao_pedido) = 'delivered' AND id_pedido IS NOT NULL
),
orders AS (
  SELECT id_pedido,
         arg_min(id_cliente, linha) FILTER (WHERE id_cliente IS NOT NULL) AS id_cliente,
         arg_min(data_pedido, linha) FILTER (WHERE data_pedido IS NOT NULL) AS data_pedido,
         arg_min(estado, linha) FILTER (WHERE estado IS NOT NULL) AS estado,
         arg_min(cidade, linha) FILTER (WHERE cidade IS NOT NULL) AS cidade,
         CAST(COALESCE(sum(valor), 0) AS DECIMAL(28,2)) AS valor_total,
         CAST(COALESCE(sum(frete), 0) AS DECIMAL(28,2)) AS frete_total,
         count(id_produto) AS qtd_itens
  FROM typed GROUP BY id_pedido
)"""


_ORDER_COLUMNS = """id_pedido, id_cliente, data_pedido, estado, cidade, valor_total, frete_total, qtd_itens,
       CASE WHEN qtd_itens > 0 THEN CAST(valor_total AS DOUBLE) / qtd_itens END AS ticket_medio"""

PARSE_BRL_AMOUNTS_SQL = f"""WITH {_LINES}
SELECT linha, {_brl('soma_de_preco_real')} AS valor, {_brl('soma_de_preco_frete_real')} AS frete FROM lines"""

MARKET_AMOUNT_ERRORS_SQL = f"""WITH {_LINES},
stacked AS (
  SELECT linha, 'soma_de_preco_real' AS coluna, soma_de_preco_real AS texto FROM lines
  UNION ALL SELECT linha, 'soma_de_preco_frete_real', soma_de_preco_frete_real FROM lines
)
SELECT linha, coluna, texto FROM stacked WHERE texto IS NOT NULL AND {_brl('texto')} IS NULL"""

MONTH_NAME_NUMBERS_SQL = f"SELECT mes, {_month('lower(mes)')} AS mes_num FROM (SELECT DISTINCT mes FROM market_order_lines)"

MARKET_ORDER_DATES_SQL = f"WITH {_LINES}\nSELECT linha, {_date(_month('lower(mes)'))} AS data_pedido FROM lines"

DELIVERED_MARKET_LINES_SQL = f"WITH {_LINES}\nSELECT linha FROM lines WHERE lower(situacao_pedido) = 'delivered'"

LOAD_MARKET_ORDERS_SQL = f"WITH {_orders('lower(mes)')}\nSELECT {_ORDER_COLUMNS} FROM orders"

MARKET_ORDERS_FOLDED_MONTHS_SQL = f"WITH {_orders(_FOLD)}\nSELECT {_ORDER_COLUMNS} FROM orders"

MARKET_REVENUE_BY_STATE_MONTH_SQL = f"""WITH {_orders('lower(mes)')}
SELECT estado, CAST(year(data_pedido) AS INTEGER) AS ano, CAST(month(data_pedido) AS INTEGER) AS mes,
       count(*) AS pedidos, CAST(sum(valor_total) AS DECIMAL(38,2)) AS receita,
       CAST(sum(frete_total) AS DECIMAL(38,2)) AS frete
FROM orders GROUP BY ALL"""

_COMPETITOR = f"""competitor AS (
  SELECT sku, nome_do_produto, categoria, {_brl('price_brl')} AS price_brl, desconto_pct, avaliacao,
         no_avaliacoes, cor, data_coleta
  FROM competitor_prices
)"""

LOAD_COMPETITOR_PRICES_SQL = f"WITH {_COMPETITOR}\nSELECT * FROM competitor"

COMPETITOR_PRICE_BY_CATEGORY_SQL = f"""WITH {_COMPETITOR}
SELECT categoria, count(*) AS produtos, count(price_brl) AS com_preco, min(price_brl) AS preco_min,
       max(price_brl) AS preco_max, avg(CAST(price_brl AS DOUBLE)) AS preco_medio
FROM competitor GROUP BY categoria"""

SHOP_VS_COMPETITOR_PRICES_SQL = "WITH " + DIM_CTE.lstrip() + f""", {_COMPETITOR},
shop AS (SELECT categoria, avg(CAST(preco_cheio AS DOUBLE)) AS preco_loja FROM dim
         WHERE categoria IS NOT NULL AND preco_cheio IS NOT NULL GROUP BY categoria),
comp AS (SELECT categoria, avg(CAST(price_brl AS DOUBLE)) AS preco_concorrente FROM competitor
         WHERE categoria IS NOT NULL AND price_brl IS NOT NULL GROUP BY categoria)
SELECT s.categoria, s.preco_loja, c.preco_concorrente,
       CASE WHEN c.preco_concorrente <> 0 THEN s.preco_loja / c.preco_concorrente END AS razao
FROM shop s JOIN comp c ON s.categoria = c.categoria"""

NORMALIZE_CSV_HEADERS_SQL = """
SELECT table_name AS tabela, CAST(ordinal_position - 1 AS INTEGER) AS posicao, column_name AS original,
       regexp_replace(regexp_replace(lower(trim(regexp_replace(strip_accents(column_name), '[^\\x00-\\x7F]', '', 'g'))),
                                     '\\s+', '_', 'g'), '[^A-Za-z0-9_]', '', 'g') AS normalizado
FROM information_schema.columns WHERE table_name IN ('market_order_lines', 'competitor_prices')"""

STREAMING_INSERTS_PER_ORDER_SQL = """
SELECT id_pedido, count(*) AS linhas, count(DISTINCT lote) AS lotes, max(inserted_at) AS ultimo
FROM order_inserts GROUP BY id_pedido"""

ORDERS_BY_STATE_STATUS_SQL = f"""
WITH typed AS (SELECT estado_cliente AS estado, trim(lower(situacao_pedido)) AS situacao, id_pedido,
                      {_brl('soma_de_preco_real')} AS valor FROM market_order_lines),
per AS (SELECT estado, situacao, count(DISTINCT id_pedido) AS pedidos, CAST(sum(valor) AS DECIMAL(28,2)) AS valor
        FROM typed GROUP BY ALL),
tot AS (SELECT estado, count(DISTINCT id_pedido) AS total FROM typed GROUP BY ALL)
SELECT p.estado, p.situacao, p.pedidos, p.valor,
       CASE WHEN t.total > 0 THEN CAST(p.pedidos AS DOUBLE) / t.total END AS participacao
FROM per p LEFT JOIN tot t ON p.estado IS NOT DISTINCT FROM t.estado"""

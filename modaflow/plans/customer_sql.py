"""Reference SQL (DuckDB) for jobs on customers, baskets and prices; tests compare each job with its constant."""
from modaflow.plans.market_sql import LOAD_MARKET_ORDERS_SQL
from modaflow.plans.products_sql import DIM_CTE
from modaflow.plans.shop_sql import (
    BUILD_CUSTOMER_DIMENSION_SQL, DELIVERY_ADDRESSES_SQL, FACT_CTE, HEADERS_CTE, ORDER_ITEMS_SINGLE_PAYMENT_SQL,
)

LIVE_DAILY_SALES_SQL = """
SELECT CAST(CASE WHEN regexp_full_match(data_criacao, '\\d{4}-\\d{2}-\\d{2}T\\d{2}:\\d{2}:\\d{2}(\\.\\d{1,6})?')
                 THEN TRY_CAST(data_criacao AS TIMESTAMP) END AS DATE) AS dia,
       count(*) AS pedidos, CAST(sum(TRY_CAST(valor_subtotal AS DECIMAL(18,2))) AS DECIMAL(28,2)) AS receita
FROM (SELECT DISTINCT numero, data_criacao, valor_subtotal FROM order_details WHERE numero IS NOT NULL) GROUP BY ALL"""

CUSTOMER_COHORT_RETENTION_SQL = "WITH " + HEADERS_CTE + """,
active AS (SELECT DISTINCT id_cliente, CAST(date_trunc('month', data_pedido) AS DATE) AS mes
           FROM headers WHERE id_cliente IS NOT NULL AND data_pedido IS NOT NULL),
won AS (SELECT id_cliente, min(mes) AS coorte FROM active GROUP BY id_cliente),
sizes AS (SELECT coorte, count(*) AS clientes FROM won GROUP BY coorte)
SELECT coorte, CAST(date_diff('month', coorte, mes) AS INTEGER) AS meses, clientes, count(*) AS ativos,
       count(*) / clientes AS retencao
FROM active JOIN won USING (id_cliente) JOIN sizes USING (coorte) GROUP BY coorte, mes, clientes"""

PRODUCTS_BOUGHT_TOGETHER_SQL = "WITH " + HEADERS_CTE + """,
sold AS (SELECT DISTINCT id_pedido, TRY_CAST(regexp_extract(produto_filho, '/produto/(\\d+)', 1) AS BIGINT) AS produto
         FROM lines WHERE TRY_CAST(regexp_extract(produto_filho, '/produto/(\\d+)', 1) AS BIGINT) IS NOT NULL),
totals AS (SELECT produto, count(*) AS pedidos FROM sold GROUP BY produto),
pairs AS (SELECT a.produto AS produto_a, b.produto AS produto_b, count(*) AS pedidos_juntos
          FROM sold a JOIN sold b ON a.id_pedido = b.id_pedido AND a.produto < b.produto GROUP BY ALL)
SELECT produto_a, produto_b, pedidos_juntos, a.pedidos AS pedidos_a, b.pedidos AS pedidos_b,
       CAST(pedidos_juntos AS DOUBLE) * (SELECT count(DISTINCT id_pedido) FROM sold) / (CAST(a.pedidos AS DOUBLE) * b.pedidos) AS lift
FROM pairs JOIN totals a ON a.produto = produto_a JOIN totals b ON b.produto = produto_b"""

PRODUCT_PRICE_HISTORY_SQL = """
WITH records AS (
  SELECT produto, pagina, posicao, id, TRY_CAST(cheio AS DECIMAL(18,2)) AS preco_cheio, TRY_CAST(promocional AS DECIMAL(18,2)) AS preco_promocional
  FROM product_prices
),
linked AS (
  SELECT *, row_number() OVER w AS n, lag(preco_cheio) OVER w AS cheio_anterior, lag(preco_promocional) OVER w AS promocional_anterior
  FROM records WINDOW w AS (PARTITION BY produto ORDER BY pagina, posicao, id)
)
SELECT produto, row_number() OVER (PARTITION BY produto ORDER BY n) AS versao, pagina, posicao, preco_cheio, preco_promocional,
       cheio_anterior, promocional_anterior
FROM linked WHERE n = 1 OR preco_cheio IS DISTINCT FROM cheio_anterior OR preco_promocional IS DISTINCT FROM promocional_anterior"""

SIZE_MIX_BY_CATEGORY_SQL = f"WITH single AS ({ORDER_ITEMS_SINGLE_PAYMENT_SQL}), " + DIM_CTE.lstrip() + """,
mix AS (SELECT categoria, numero_tamanho, CAST(sum(qtd_produto) AS DECIMAL(28,3)) AS unidades
        FROM single JOIN dim USING (id_produto) GROUP BY ALL)
SELECT *, CAST(unidades AS DOUBLE) / nullif(CAST(sum(unidades) OVER (PARTITION BY categoria) AS DOUBLE), 0) AS participacao FROM mix"""

SCORE_CUSTOMERS_RFM_SQL = "WITH " + HEADERS_CTE + """,
customers AS (
  SELECT id_cliente, CAST(max(data_pedido) AS DATE) AS ultimo, count(*) AS pedidos, CAST(coalesce(sum(valor_total), 0) AS DECIMAL(28,2)) AS valor
  FROM headers WHERE id_cliente IS NOT NULL AND data_pedido IS NOT NULL GROUP BY id_cliente
)
SELECT id_cliente, CAST((SELECT max(ultimo) FROM customers) - ultimo AS INTEGER) AS dias, pedidos, valor,
       CAST(1 + 5 * (rank() OVER (ORDER BY ultimo) - 1) // count(*) OVER () AS INTEGER) AS nota_recencia,
       CAST(1 + 5 * (rank() OVER (ORDER BY pedidos) - 1) // count(*) OVER () AS INTEGER) AS nota_frequencia,
       CAST(1 + 5 * (rank() OVER (ORDER BY valor) - 1) // count(*) OVER () AS INTEGER) AS nota_valor
FROM customers"""

CHECK_WAREHOUSE_LINKS_SQL = f"WITH {FACT_CTE}, clientes AS ({BUILD_CUSTOMER_DIMENSION_SQL}), " + DIM_CTE.lstrip() + """
SELECT 'clientes' AS tabela, id_cliente AS id, count(*) AS linhas, count(DISTINCT id_pedido) AS pedidos, max(data_pedido) AS ultimo
FROM fact WHERE id_cliente IS NULL OR id_cliente NOT IN (SELECT id_cliente FROM clientes) GROUP BY id_cliente
UNION ALL
SELECT 'produtos', id_produto, count(*), count(DISTINCT id_pedido), max(data_pedido)
FROM fact WHERE id_produto IS NULL OR id_produto NOT IN (SELECT id_produto FROM dim) GROUP BY id_produto"""

SALES_DASHBOARD_CUBE_SQL = f"WITH single AS ({ORDER_ITEMS_SINGLE_PAYMENT_SQL}), addressed AS ({DELIVERY_ADDRESSES_SQL}), " + DIM_CTE.lstrip() + """,
sold AS (SELECT s.*, CAST(date_trunc('month', data_pedido) AS DATE) AS mes, a.estado, d.categoria
         FROM single s LEFT JOIN addressed a ON a.numero_pedido = s.id_pedido LEFT JOIN dim d ON d.id_produto = s.id_produto)
SELECT grouping(mes) = 0 AS por_mes, grouping(estado) = 0 AS por_estado, grouping(categoria) = 0 AS por_categoria, mes, estado, categoria,
       count(DISTINCT id_pedido) AS pedidos, count(DISTINCT id_cliente) AS clientes, CAST(sum(qtd_produto) AS DECIMAL(28,3)) AS unidades,
       CAST(sum(CAST(preco_produto AS DECIMAL(38,2)) * qtd_produto) AS DECIMAL(38,5)) AS receita
FROM sold GROUP BY CUBE (mes, estado, categoria)"""

SHOP_VS_MARKET_BY_CITY_SQL = f"WITH shop AS ({DELIVERY_ADDRESSES_SQL}), market AS ({LOAD_MARKET_ORDERS_SQL})" + """,
places AS (SELECT estado, cidade, 1 AS loja, 0 AS mercado FROM shop UNION ALL SELECT estado, cidade, 0, 1 FROM market),
plain AS (SELECT * REPLACE (trim(regexp_replace(lower(strip_accents(cidade)), '[\\s\\x{a0}]+', ' ', 'g')) AS cidade) FROM places),
cities AS (SELECT estado, cidade, CAST(sum(loja) AS BIGINT) AS pedidos_loja, CAST(sum(mercado) AS BIGINT) AS pedidos_mercado
           FROM plain WHERE estado IS NOT NULL AND cidade != '' GROUP BY ALL),
shares AS (SELECT *, pedidos_loja / nullif(sum(pedidos_loja) OVER (), 0) AS parte_loja,
                  pedidos_mercado / nullif(sum(pedidos_mercado) OVER (), 0) AS parte_mercado FROM cities)
SELECT *, parte_loja / nullif(parte_mercado, 0) AS indice FROM shares"""

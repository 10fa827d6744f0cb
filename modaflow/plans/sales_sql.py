"""Reference SQL (DuckDB) for the sales reports; tests compare each job with its constant."""
from modaflow.plans.products_sql import DIM_CTE
from modaflow.plans.shop_sql import FACT_CTE

_FACT = "WITH " + FACT_CTE

MONTHLY_REVENUE_SQL = _FACT + """
SELECT CAST(year(data_pedido) AS INTEGER) AS ano, CAST(month(data_pedido) AS INTEGER) AS mes,
       CAST(sum(valor_subtotal_pedido) AS DECIMAL(28,2)) AS receita_liquida
FROM fact GROUP BY ALL ORDER BY ano NULLS LAST, mes NULLS LAST"""

MONTHLY_REVENUE_PER_ORDER_SQL = _FACT + """
SELECT CAST(year(data_pedido) AS INTEGER) AS ano, CAST(month(data_pedido) AS INTEGER) AS mes,
       CAST(sum(valor_subtotal_pedido) AS DECIMAL(28,2)) AS receita_liquida
FROM (SELECT DISTINCT id_pedido, data_pedido, valor_subtotal_pedido FROM fact) GROUP BY ALL"""

PRODUCT_UNITS_SQL = _FACT + """
SELECT id_produto, max(nome_produto) AS nome_produto, CAST(sum(qtd_produto) AS DECIMAL(28,3)) AS total_vendido
FROM fact GROUP BY id_produto"""

TOP_SELLING_PRODUCTS_SQL = PRODUCT_UNITS_SQL + """
ORDER BY total_vendido DESC NULLS FIRST, id_produto ASC NULLS FIRST LIMIT 5"""

UNITS_BY_PRODUCT_MONTH_SQL = _FACT + """
SELECT id_produto, CAST(year(data_pedido) AS INTEGER) AS ano, CAST(month(data_pedido) AS INTEGER) AS mes,
       CAST(sum(qtd_produto) AS DECIMAL(28,3)) AS unidades, count(*) AS linhas
FROM fact GROUP BY ALL"""

REVENUE_BY_CATEGORY_MONTH_SQL = "WITH " + FACT_CTE + ", " + DIM_CTE.lstrip() + """
SELECT d.categoria, CAST(year(f.data_pedido) AS INTEGER) AS ano, CAST(month(f.data_pedido) AS INTEGER) AS mes,
       CAST(sum(f.preco_produto * f.qtd_produto) AS DECIMAL(38,5)) AS receita,
       CAST(sum(f.qtd_produto) AS DECIMAL(28,3)) AS unidades
FROM fact f LEFT JOIN dim d ON f.id_produto = d.id_produto GROUP BY ALL"""

TOP_PRODUCTS_BY_CATEGORY_SQL = "WITH " + FACT_CTE + ", " + DIM_CTE.lstrip() + """,
units AS (
  SELECT id_produto, max(nome_produto) AS nome_produto, CAST(sum(qtd_produto) AS DECIMAL(28,3)) AS total_vendido
  FROM fact GROUP BY id_produto
),
ranked AS (
  SELECT d.categoria, u.id_produto, u.nome_produto, u.total_vendido,
         row_number() OVER (PARTITION BY d.categoria ORDER BY u.total_vendido DESC, u.id_produto) AS posicao
  FROM units u JOIN dim d ON u.id_produto = d.id_produto
  WHERE u.id_produto IS NOT NULL AND u.total_vendido IS NOT NULL AND d.categoria IS NOT NULL
)
SELECT categoria, CAST(posicao AS INTEGER) AS posicao, id_produto, nome_produto, total_vendido
FROM ranked WHERE posicao <= 5"""

REVENUE_BY_PAYMENT_METHOD_SQL = _FACT + """
SELECT p.forma_pagamento_nome AS forma_pagamento, CAST(year(h.data_pedido) AS INTEGER) AS ano,
       CAST(month(h.data_pedido) AS INTEGER) AS mes, count(*) AS pagamentos,
       CAST(sum(p.valor) AS DECIMAL(28,2)) AS valor
FROM payments p LEFT JOIN headers h ON p.id_pedido = h.id_pedido GROUP BY ALL"""

FORECAST_SERIES_SQL = _FACT + """
SELECT make_date(ano, mes, 1) AS ds, CAST(receita AS DOUBLE) / 10 AS y FROM (
  SELECT CAST(year(data_pedido) AS INTEGER) AS ano, CAST(month(data_pedido) AS INTEGER) AS mes,
         sum(valor_subtotal_pedido) AS receita
  FROM fact WHERE data_pedido IS NOT NULL GROUP BY ALL)"""

FORECAST_CALENDAR_SQL = _FACT + """,
series AS (SELECT DISTINCT CAST(date_trunc('month', data_pedido) AS DATE) AS ds FROM fact WHERE data_pedido IS NOT NULL)
SELECT ds, false AS futuro FROM series
UNION ALL
SELECT CAST(last_day(CAST((SELECT max(ds) FROM series) AS DATE) + to_months(CAST(i AS INTEGER))) AS DATE), true
FROM range(0, 6) t(i)"""

REVENUE_BY_STATE_MONTH_SQL = _FACT + """
SELECT d.endereco_entrega.estado AS estado, CAST(year(h.data_pedido) AS INTEGER) AS ano,
       CAST(month(h.data_pedido) AS INTEGER) AS mes, count(*) AS pedidos,
       CAST(sum(h.valor_subtotal) AS DECIMAL(28,2)) AS receita, CAST(sum(h.valor_envio) AS DECIMAL(28,2)) AS frete,
       CAST(sum(h.valor_subtotal) AS DOUBLE) / count(*) AS ticket_medio
FROM headers h JOIN docs d ON h.id_pedido = d.numero GROUP BY ALL"""

REPEAT_CUSTOMER_GAPS_SQL = _FACT + """,
ranked AS (
  SELECT id_cliente, data_pedido, row_number() OVER (PARTITION BY id_cliente ORDER BY data_pedido, id_pedido) AS n
  FROM headers WHERE id_cliente IS NOT NULL AND data_pedido IS NOT NULL
)
SELECT id_cliente, max(data_pedido) FILTER (WHERE n = 1) AS primeiro, max(data_pedido) FILTER (WHERE n = 2) AS segundo,
       epoch_us(max(data_pedido) FILTER (WHERE n = 2)) / 86400000000.0
         - epoch_us(max(data_pedido) FILTER (WHERE n = 1)) / 86400000000.0 AS dias_ate_segundo
FROM ranked WHERE n <= 2 GROUP BY id_cliente HAVING count(*) = 2"""

"""Reference SQL (DuckDB) for the shop jobs: landing, reconciliation, order views, customers.

Each constant is a complete query over the input tables registered as views
under their names; tests compare the Spark job of the same name with it.
"""

# Shared steps: summary rows of the list pages, the per-order round, and the
# reconciled document set (first extract plus the first retry round that
# returned each missing listed order).
_SUMMARIES = """
summaries AS (
  SELECT pagina, unnest(generate_series(0, len(lst) - 1)) AS posicao, unnest(lst) AS s
  FROM (SELECT pagina, CASE WHEN len(objects) > 0 THEN objects ELSE results END AS lst FROM order_pages)
),
summary_rows AS (
  SELECT pagina, CAST(posicao AS INTEGER) AS posicao, s.numero AS numero, s.resource_uri AS resource_uri,
         s.situacao_codigo AS situacao_codigo
  FROM summaries
),
listed AS (SELECT DISTINCT numero FROM summary_rows WHERE numero IS NOT NULL)"""

_DOCS = _SUMMARIES + """,
landed AS (SELECT DISTINCT numero FROM order_details WHERE numero IS NOT NULL),
retried AS (
  SELECT numero, min(tentativa) AS r FROM order_retries
  WHERE numero IS NOT NULL AND tentativa BETWEEN 1 AND 5 GROUP BY numero
),
rounds AS (
  SELECT l.numero, CASE WHEN d.numero IS NOT NULL THEN 0 ELSE t.r END AS rodada
  FROM listed l LEFT JOIN landed d ON l.numero = d.numero LEFT JOIN retried t ON l.numero = t.numero
),
docs AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY numero) AS rn FROM order_details WHERE numero IS NOT NULL)
  WHERE rn = 1
  UNION ALL
  SELECT * EXCLUDE (rn, tentativa) FROM (
    SELECT o.*, row_number() OVER (PARTITION BY o.numero) AS rn
    FROM order_retries o JOIN rounds r ON o.numero = r.numero AND o.tentativa = r.rodada
    WHERE r.rodada >= 1)
  WHERE rn = 1
)"""

_TS = ("CASE WHEN regexp_full_match({c}, '\\d{{4}}-\\d{{2}}-\\d{{2}}T\\d{{2}}:\\d{{2}}:\\d{{2}}(\\.\\d{{1,6}})?') "
       "THEN TRY_CAST({c} AS TIMESTAMP) END")
_CUSTOMER_ID = ("COALESCE(cliente.id, TRY_CAST(string_split(trim(cliente.resource_uri, '/'), '/')[-1] AS BIGINT))")

_HEADERS = _DOCS + f""",
headers AS (
  SELECT numero AS id_pedido, {_TS.format(c='data_criacao')} AS data_pedido,
         TRY_CAST(valor_desconto AS DECIMAL(18,2)) AS valor_desconto,
         TRY_CAST(valor_envio AS DECIMAL(18,2)) AS valor_envio,
         TRY_CAST(valor_subtotal AS DECIMAL(18,2)) AS valor_subtotal,
         TRY_CAST(valor_total AS DECIMAL(18,2)) AS valor_total,
         {_CUSTOMER_ID} AS id_cliente, situacao.nome AS situacao_nome
  FROM docs
),
lines AS (
  SELECT id_pedido, CAST(posicao AS INTEGER) AS posicao, it.nome AS nome_produto,
         TRY_CAST(it.preco_cheio AS DECIMAL(18,2)) AS preco_cheio,
         TRY_CAST(it.preco_promocional AS DECIMAL(18,2)) AS preco_promocional,
         TRY_CAST(it.preco_subtotal AS DECIMAL(18,2)) AS preco_subtotal,
         TRY_CAST(it.preco_venda AS DECIMAL(18,2)) AS preco_venda,
         it.produto AS produto_filho, it.produto_pai AS produto_pai,
         TRY_CAST(it.quantidade AS DECIMAL(18,3)) AS quantidade
  FROM (SELECT numero AS id_pedido, unnest(generate_series(0, len(itens) - 1)) AS posicao, unnest(itens) AS it
        FROM docs)
),
payments AS (
  SELECT id_pedido, CAST(posicao AS INTEGER) AS posicao, pg.id AS id,
         pg.forma_pagamento.codigo AS forma_pagamento_codigo, pg.forma_pagamento.nome AS forma_pagamento_nome,
         TRY_CAST(pg.valor AS DECIMAL(18,2)) AS valor
  FROM (SELECT numero AS id_pedido, unnest(generate_series(0, len(pagamentos) - 1)) AS posicao,
               unnest(pagamentos) AS pg FROM docs)
),
addresses AS (
  SELECT numero AS numero_pedido, endereco_entrega.id AS id, endereco_entrega.nome AS nome,
         endereco_entrega.cpf AS cpf, endereco_entrega.cep AS cep, endereco_entrega.cidade AS cidade,
         endereco_entrega.estado AS estado, endereco_entrega.logradouro AS logradouro
  FROM docs
  WHERE endereco_entrega IS NOT NULL AND NOT (endereco_entrega.id IS NULL AND endereco_entrega.nome IS NULL
    AND endereco_entrega.cpf IS NULL AND endereco_entrega.cep IS NULL AND endereco_entrega.cidade IS NULL
    AND endereco_entrega.estado IS NULL AND endereco_entrega.logradouro IS NULL)
),
first_address AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY cpf ORDER BY numero_pedido) AS rn FROM addresses)
  WHERE rn = 1
)"""

SCAN_ORDER_PAGES_SQL = "WITH " + _SUMMARIES + "\nSELECT * FROM summary_rows"

VALID_ORDER_SUMMARIES_SQL = "WITH " + _SUMMARIES + """
SELECT * FROM summary_rows WHERE numero IS NOT NULL OR (resource_uri IS NOT NULL AND resource_uri <> '')"""

DISTINCT_LISTED_ORDERS_SQL = "WITH " + _SUMMARIES + "\nSELECT numero FROM listed"

MISSING_ORDER_DETAILS_SQL = "WITH " + _SUMMARIES + """
SELECT numero FROM listed WHERE numero NOT IN (SELECT numero FROM order_details WHERE numero IS NOT NULL)"""

RETRY_WORKLIST_SQL = "WITH " + _SUMMARIES + """
SELECT * FROM summary_rows
WHERE numero IN (SELECT numero FROM listed
                 WHERE numero NOT IN (SELECT numero FROM order_details WHERE numero IS NOT NULL))"""

RECONCILE_ORDER_DETAILS_SQL = "WITH " + _DOCS + "\nSELECT numero, CAST(rodada AS BIGINT) AS rodada FROM rounds"

LAND_ORDER_BLOCKS_SQL = """
SELECT numero FROM order_details
WHERE NOT (numero IS NULL AND data_criacao IS NULL AND valor_desconto IS NULL AND valor_envio IS NULL
  AND valor_subtotal IS NULL AND valor_total IS NULL AND cliente IS NULL AND situacao IS NULL AND itens IS NULL
  AND pagamentos IS NULL AND envios IS NULL AND endereco_entrega IS NULL AND received_at IS NULL)"""

LANDING_DUPLICATES_SQL = """
WITH allrows AS (
  SELECT numero, 1 AS extrato, CAST(NULL AS BIGINT) AS tentativa FROM order_details WHERE numero IS NOT NULL
  UNION ALL
  SELECT numero, 0, tentativa FROM order_retries WHERE numero IS NOT NULL
)
SELECT numero, count(*) AS copias, CAST(sum(extrato) AS BIGINT) AS copias_extrato,
       count(DISTINCT tentativa) AS rodadas
FROM allrows GROUP BY numero HAVING count(*) > 1"""

LANDING_ROW_COUNTS_SQL = "WITH " + _SUMMARIES + """
SELECT 'resumos' AS tabela, (SELECT count(*) FROM summary_rows) AS linhas
UNION ALL SELECT 'detalhes', (SELECT count(*) FROM order_details WHERE NOT (numero IS NULL AND data_criacao IS NULL
  AND valor_desconto IS NULL AND valor_envio IS NULL AND valor_subtotal IS NULL AND valor_total IS NULL
  AND cliente IS NULL AND situacao IS NULL AND itens IS NULL AND pagamentos IS NULL AND envios IS NULL
  AND endereco_entrega IS NULL AND received_at IS NULL))
UNION ALL SELECT 'retentativas', (SELECT count(*) FROM order_retries WHERE numero IS NOT NULL)
UNION ALL SELECT 'clientes', (SELECT count(*) FROM shop_customers)
UNION ALL SELECT 'produtos', (SELECT count(*) FROM shop_products)
UNION ALL SELECT 'precos', (SELECT count(*) FROM product_prices)"""

ORDER_HEADERS_SQL = "WITH " + _HEADERS + "\nSELECT * FROM headers"

ORDER_LINES_SQL = "WITH " + _HEADERS + "\nSELECT * FROM lines"

ORDER_PAYMENTS_SQL = "WITH " + _HEADERS + "\nSELECT * FROM payments"

ORDER_SHIPMENTS_SQL = "WITH " + _DOCS + """
SELECT id_pedido, CAST(posicao AS INTEGER) AS posicao, en.id AS id, en.forma_envio.nome AS forma_envio_nome,
       TRY_CAST(en.valor AS DECIMAL(18,2)) AS valor
FROM (SELECT numero AS id_pedido, unnest(generate_series(0, len(envios) - 1)) AS posicao, unnest(envios) AS en
      FROM docs)"""

DELIVERY_ADDRESSES_SQL = "WITH " + _HEADERS + "\nSELECT * FROM addresses"

LINES_WITH_ORDER_SQL = "WITH " + _HEADERS + """
SELECT l.id_pedido, l.posicao, l.produto_filho, l.quantidade, h.data_pedido, h.id_cliente, h.situacao_nome,
       h.valor_envio, h.valor_subtotal, h.valor_total
FROM lines l LEFT JOIN headers h ON l.id_pedido = h.id_pedido"""

LINES_FIRST_PAYMENT_SQL = "WITH " + _HEADERS + """
SELECT l.id_pedido, l.posicao, p.forma_pagamento_nome AS forma_pagamento
FROM lines l LEFT JOIN (SELECT * FROM payments WHERE posicao = 0) p ON l.id_pedido = p.id_pedido"""

CUSTOMER_ID_FROM_URI_SQL = "WITH " + _DOCS + """
SELECT numero AS id_pedido, cliente.resource_uri AS resource_uri,
       string_split(trim(cliente.resource_uri, '/'), '/')[-1] AS id_cliente_uri
FROM docs"""

PRODUCT_ID_FROM_URI_SQL = "WITH " + _HEADERS + """
SELECT id_pedido, posicao,
       CASE WHEN strpos(produto_filho, '/produto/') > 0 THEN TRY_CAST(NULLIF(regexp_extract(
         substr(produto_filho, strpos(produto_filho, '/produto/') + 9), '^(\\d+)', 1), '') AS BIGINT) END AS id_produto
FROM lines"""

ORDER_AMOUNT_CHECK_SQL = "WITH " + _HEADERS + """,
checked AS (
  SELECT h.id_pedido, s.soma_itens, h.valor_subtotal, h.valor_subtotal + h.valor_envio - h.valor_desconto AS esperado_total,
         h.valor_total
  FROM headers h LEFT JOIN (SELECT id_pedido, sum(preco_subtotal) AS soma_itens FROM lines GROUP BY id_pedido) s
    ON h.id_pedido = s.id_pedido
),
flagged AS (
  SELECT *, COALESCE(soma_itens = valor_subtotal, false) AS ok_itens,
         COALESCE(esperado_total = valor_total, false) AS ok_total
  FROM checked
)
SELECT id_pedido, CAST(soma_itens AS DECIMAL(28,2)) AS soma_itens, valor_subtotal,
       CAST(esperado_total AS DECIMAL(20,2)) AS esperado_total, valor_total,
       CASE WHEN NOT ok_itens AND NOT ok_total THEN 'ambos' WHEN NOT ok_itens THEN 'itens' ELSE 'total' END AS motivo
FROM flagged WHERE NOT ok_itens OR NOT ok_total"""

CUSTOMER_ORDER_SUMMARY_SQL = "WITH " + _HEADERS + """
SELECT id_cliente, count(*) AS pedidos, min(data_pedido) AS primeiro, max(data_pedido) AS ultimo,
       CAST(sum(valor_total) AS DECIMAL(28,2)) AS valor
FROM headers GROUP BY id_cliente"""

FIRST_ADDRESS_PER_CPF_SQL = "WITH " + _HEADERS + "\nSELECT cpf, numero_pedido, cep, cidade, estado FROM first_address"

CUSTOMERS_WITH_ADDRESS_SQL = "WITH " + _HEADERS + """
SELECT c.pagina, c.posicao, c.id, c.nome AS nome_cliente, c.cpf, a.id AS id_endereco, a.nome AS nome_endereco,
       a.cep, a.cidade, a.estado
FROM shop_customers c LEFT JOIN first_address a ON c.cpf IS NOT DISTINCT FROM a.cpf"""

_DIM_CUSTOMERS = """
SELECT DISTINCT c.id AS id_cliente, c.nome AS nome_cliente, c.cpf, c.sexo, c.data_nascimento, c.email,
       c.data_criacao, a.cep AS cep_cliente, a.cidade AS cidade_cliente, a.estado AS estado_cliente
FROM shop_customers c LEFT JOIN first_address a ON {cond}"""

BUILD_CUSTOMER_DIMENSION_SQL = "WITH " + _HEADERS + _DIM_CUSTOMERS.format(cond="c.cpf IS NOT DISTINCT FROM a.cpf")

CUSTOMERS_STRICT_NULL_CPF_SQL = "WITH " + _HEADERS + _DIM_CUSTOMERS.format(cond="c.cpf = a.cpf")

CUSTOMERS_BY_STATE_SQL = "WITH " + _HEADERS + ", dim AS (" + _DIM_CUSTOMERS.format(
    cond="c.cpf IS NOT DISTINCT FROM a.cpf") + """)
SELECT estado_cliente, count(DISTINCT id_cliente) AS clientes, count(*) AS linhas FROM dim GROUP BY estado_cliente"""

HEADERS_CTE = _HEADERS

# The order-line fact, as a reusable step for the sales SQL.
FACT_CTE = _HEADERS + """,
fact AS (
  SELECT h.data_pedido, h.id_pedido, h.id_cliente,
         CASE WHEN strpos(it.produto, '/produto/') > 0 THEN TRY_CAST(NULLIF(regexp_extract(
           substr(it.produto, strpos(it.produto, '/produto/') + 9), '^(\\d+)', 1), '') AS BIGINT) END AS id_produto,
         it.nome AS nome_produto, TRY_CAST(it.preco_venda AS DECIMAL(18,2)) AS preco_produto,
         TRY_CAST(it.quantidade AS DECIMAL(18,3)) AS qtd_produto, h.valor_envio AS valor_envio_pedido,
         h.valor_subtotal AS valor_subtotal_pedido, h.valor_total AS valor_total_pedido,
         h.situacao_nome AS situacao_pedido, pg.forma_pagamento.nome AS forma_pagamento
  FROM (SELECT numero, unnest(itens) AS it, pagamentos FROM docs) d
  JOIN headers h ON h.id_pedido = d.numero
  LEFT JOIN LATERAL (SELECT unnest(CASE WHEN len(d.pagamentos) > 0 THEN d.pagamentos
                                        ELSE [NULL] END) AS pg) p ON true
)"""

BUILD_ORDER_ITEMS_FACT_SQL = "WITH " + FACT_CTE + "\nSELECT * FROM fact"

ORDER_ITEMS_SINGLE_PAYMENT_SQL = "WITH " + _HEADERS + """
SELECT h.data_pedido, h.id_pedido, h.id_cliente,
       CASE WHEN strpos(it.produto, '/produto/') > 0 THEN TRY_CAST(NULLIF(regexp_extract(
         substr(it.produto, strpos(it.produto, '/produto/') + 9), '^(\\d+)', 1), '') AS BIGINT) END AS id_produto,
       it.nome AS nome_produto, TRY_CAST(it.preco_venda AS DECIMAL(18,2)) AS preco_produto,
       TRY_CAST(it.quantidade AS DECIMAL(18,3)) AS qtd_produto, h.valor_envio AS valor_envio_pedido,
       h.valor_subtotal AS valor_subtotal_pedido, h.valor_total AS valor_total_pedido,
       h.situacao_nome AS situacao_pedido, d.pagamentos[1].forma_pagamento.nome AS forma_pagamento
FROM (SELECT numero, unnest(itens) AS it, pagamentos FROM docs) d JOIN headers h ON h.id_pedido = d.numero"""

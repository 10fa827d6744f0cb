"""Reference SQL (DuckDB) for the product jobs; tests compare each job with its constant."""

_SIZE_LIST = "('pp', 'p', 'm', 'g', 'gg', 'xg', 'un', 'u', '36', '38', '40', '42', '44', '46')"

_SPLIT = f"""
split AS (
  SELECT * EXCLUDE (toks, pos),
         toks[1] AS todos_sku,
         CASE WHEN pos > 1 THEN array_to_string(toks[2:pos], '-') END AS cor_estampa,
         CASE WHEN pos > 0 THEN lower(toks[pos + 1]) END AS numero_tamanho
  FROM (
    SELECT *, COALESCE(list_position(list_transform(toks[2:], lambda x: lower(x) IN {_SIZE_LIST}), true), 0) AS pos
    FROM (SELECT * EXCLUDE (sku), COALESCE(sku, '') AS sku, string_split(COALESCE(sku, ''), '-') AS toks
          FROM shop_products))
),
bases AS (
  SELECT todos_sku, nome AS base_nome, min({{'p': pagina, 'q': posicao}}) AS base_ord
  FROM split WHERE cor_estampa IS NULL AND numero_tamanho IS NULL GROUP BY todos_sku, nome
),
prices AS (
  SELECT produto, TRY_CAST(cheio AS DECIMAL(18,2)) AS preco_cheio,
         TRY_CAST(promocional AS DECIMAL(18,2)) AS preco_promocional, pagina AS pr_pagina, posicao AS pr_posicao
  FROM product_prices
)"""

_DIM = _SPLIT + """,
named AS (
  SELECT s.*, b.base_ord, COALESCE(s.nome, b.base_nome) AS nome_produto
  FROM split s LEFT JOIN bases b ON s.todos_sku = b.todos_sku
),
priced AS (
  SELECT n.*, pr.preco_cheio, pr.preco_promocional, pr.pr_pagina, pr.pr_posicao
  FROM named n LEFT JOIN prices pr ON n.resource_uri = pr.produto
),
donors AS (
  SELECT nome_produto,
         first(preco_cheio ORDER BY pagina, posicao, base_ord, pr_pagina, pr_posicao)
           FILTER (WHERE preco_cheio IS NOT NULL) AS d_cheio,
         first(preco_promocional ORDER BY pagina, posicao, base_ord, pr_pagina, pr_posicao)
           FILTER (WHERE preco_promocional IS NOT NULL) AS d_promo
  FROM priced WHERE nome_produto IS NOT NULL GROUP BY nome_produto
),
filled AS (
  SELECT p.* REPLACE (COALESCE(p.preco_cheio, d.d_cheio) AS preco_cheio,
                      COALESCE(p.preco_promocional, d.d_promo) AS preco_promocional)
  FROM priced p LEFT JOIN donors d ON p.nome_produto = d.nome_produto
),
firsts AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY sku ORDER BY pagina, posicao, base_ord NULLS FIRST,
                                 pr_pagina NULLS FIRST, pr_posicao NULLS FIRST) AS rn FROM filled)
  WHERE rn = 1
),
dim AS (
  SELECT id AS id_produto, nome_produto, removido, tipo AS tipo_produto, cor_estampa, numero_tamanho,
         preco_cheio, preco_promocional,
         NULLIF(regexp_extract(nome_produto, '^[\\s\\p{Z}]*([^\\s\\p{Z}]+)', 1), '') AS categoria
  FROM firsts
  WHERE NOT (COALESCE(tipo = 'normal', false) OR COALESCE(sku ILIKE '%duplicado%', false)
             OR COALESCE(nome_produto ILIKE '%duplicado%', false) OR COALESCE(sku ILIKE '%produto-rascunho%', false))
)"""

# The product dimension, as a reusable step for the sales SQL.
DIM_CTE = _DIM

SPLIT_SKU_SQL = "WITH " + _SPLIT + "\nSELECT id, sku, todos_sku, cor_estampa, numero_tamanho FROM split"

BASE_PRODUCTS_SQL = "WITH " + _SPLIT + "\nSELECT todos_sku, base_nome AS nome_produto FROM bases"

INHERIT_PARENT_NAMES_SQL = "WITH " + _SPLIT + """
SELECT s.id, s.todos_sku, COALESCE(s.nome, b.base_nome) AS nome_produto
FROM split s LEFT JOIN bases b ON s.todos_sku = b.todos_sku"""

PRODUCTS_WITH_PRICES_SQL = "WITH " + _SPLIT + """
SELECT p.id, pr.preco_cheio, pr.preco_promocional FROM shop_products p LEFT JOIN prices pr ON p.resource_uri = pr.produto"""

FILL_PRICES_BY_NAME_SQL = "WITH " + _SPLIT + """,
rows_ AS (
  SELECT p.id, p.nome, p.pagina, p.posicao, pr.pr_pagina, pr.pr_posicao, pr.preco_cheio, pr.preco_promocional
  FROM shop_products p LEFT JOIN prices pr ON p.resource_uri = pr.produto
),
donors AS (
  SELECT nome,
         first(preco_cheio ORDER BY pagina, posicao, pr_pagina, pr_posicao) FILTER (WHERE preco_cheio IS NOT NULL) AS d_cheio,
         first(preco_promocional ORDER BY pagina, posicao, pr_pagina, pr_posicao)
           FILTER (WHERE preco_promocional IS NOT NULL) AS d_promo
  FROM rows_ WHERE nome IS NOT NULL GROUP BY nome
)
SELECT r.id, r.nome, COALESCE(r.preco_cheio, d.d_cheio) AS preco_cheio,
       COALESCE(r.preco_promocional, d.d_promo) AS preco_promocional
FROM rows_ r LEFT JOIN donors d ON r.nome = d.nome"""

FIRST_PRODUCT_PER_SKU_SQL = """
SELECT sku, id FROM (
  SELECT COALESCE(sku, '') AS sku, id, row_number() OVER (PARTITION BY COALESCE(sku, '') ORDER BY pagina, posicao) AS rn
  FROM shop_products)
WHERE rn = 1"""

DROP_CATALOG_JUNK_SQL = """
SELECT id FROM shop_products
WHERE NOT (COALESCE(tipo = 'normal', false) OR COALESCE(sku ILIKE '%duplicado%', false)
           OR COALESCE(nome ILIKE '%duplicado%', false) OR COALESCE(sku ILIKE '%produto-rascunho%', false))"""

PRODUCT_CATEGORY_SQL = """
SELECT id, NULLIF(regexp_extract(nome, '^[\\s\\p{Z}]*([^\\s\\p{Z}]+)', 1), '') AS categoria FROM shop_products"""

BUILD_PRODUCT_DIMENSION_SQL = "WITH " + _DIM + "\nSELECT * FROM dim"

CONFLICTING_PRICE_RECORDS_SQL = """
WITH p AS (SELECT produto, TRY_CAST(cheio AS DECIMAL(18,2)) AS cheio, TRY_CAST(promocional AS DECIMAL(18,2)) AS promo
           FROM product_prices),
g AS (
  SELECT produto, count(*) AS registros, count(DISTINCT COALESCE(CAST(cheio AS VARCHAR), chr(0))) AS c,
         count(DISTINCT COALESCE(CAST(promo AS VARCHAR), chr(0))) AS q, min(cheio) AS cheio_min, max(cheio) AS cheio_max
  FROM p GROUP BY produto
)
SELECT produto, registros, cheio_min, cheio_max, c > 1 AS cheio_difere, q > 1 AS promocional_difere
FROM g WHERE registros > 1 AND (c > 1 OR q > 1)"""

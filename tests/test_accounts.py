"""Accounts of one person: groups equal a plain search, over long chains, hot keys and odd values."""
import random

from modaflow.operators.components import connected_components
from modaflow.plans.accounts import unify_accounts


def plain_components(links):
    smallest = {}

    def root(node):
        while smallest.setdefault(node, node) != node:
            node = smallest[node]
        return node
    for a, b in links:
        low, high = sorted((root(a), root(b)))
        smallest[high] = low
    return {node: root(node) for node in smallest}


def test_components_of_chains_stars_and_random_links(spark):
    rng = random.Random(3)
    links = [(i, i + 1) for i in range(400)] + [(1000, i) for i in range(1001, 1400)]
    links += [(rng.randrange(2000, 2600), rng.randrange(2000, 2600)) for _ in range(350)] + links[:5]
    found = connected_components(spark.createDataFrame(links, "a long, b long"))
    alone = {a for a, b in links if a == b} - {n for a, b in links if a != b for n in (a, b)}
    assert {r.node: r.component for r in found.collect()} == {n: c for n, c in plain_components(links).items() if n not in alone}


def test_no_links(spark):
    assert connected_components(spark.createDataFrame([(1, 1), (None, 2)], "a long, b long")).collect() == []


def test_accounts_chain_over_cpf_and_email(spark):
    # Made-up accounts: 5-3-9 chain over a CPF in two formats and an e-mail in two spellings.
    rows = [(5, "110.035.698-40", None), (3, "11003569840", " Ana@Loja.com "), (9, None, "ana@loja.com"), (9, None, "ana@loja.com"),
            (7, "", "  "), (8, "--", None), (10, None, None), (11, "01", None), (12, "1", None)]
    rows += [(i, None, "shared@loja.com") for i in range(100, 400)]
    found = {r.id_cliente: (r.id_grupo, r.contas) for r in unify_accounts(spark.createDataFrame(rows, "id long, cpf string, email string")).collect()}
    assert found == {**{i: (3, 3) for i in (3, 5, 9)}, **{i: (i, 1) for i in (7, 8, 10, 11, 12)}, **{i: (100, 300) for i in range(100, 400)}}

"""Properties: BRL text round-trips, and results do not depend on partitioning."""
from decimal import Decimal

from hypothesis import given, settings
from hypothesis import strategies as st

from modaflow.functions import parse_brl
from modaflow.operators import multiset_equal
from modaflow.plans.products import dim_products
from tests.shop_fixture import write_shop_tables


def brl_text(value: Decimal) -> str:
    sign = "-" if value < 0 else ""
    whole, cents = f"{abs(value):.2f}".split(".")
    groups = []
    while whole:
        groups.insert(0, whole[-3:])
        whole = whole[:-3]
    return f"{sign}R$ {'.'.join(groups)},{cents}"


@settings(max_examples=25, deadline=None)
@given(st.lists(st.decimals(min_value=-10 ** 9, max_value=10 ** 9, places=2, allow_nan=False), min_size=1,
                max_size=20))
def test_brl_round_trip(spark, values):
    df = spark.createDataFrame([(brl_text(v),) for v in values], "t string")
    got = [r[0] for r in df.select(parse_brl("t")).collect()]
    assert got == [Decimal(v).quantize(Decimal("0.01")) for v in values]


def test_products_ignore_partitioning(spark, scratch_dir):
    shop = write_shop_tables(spark, scratch_dir)
    products = spark.read.parquet(f"{shop}/shop_products.parquet")
    prices = spark.read.parquet(f"{shop}/product_prices.parquet")
    base = dim_products(products, prices)
    for n in (1, 3, 7):
        shuffled = dim_products(products.repartition(n), prices.repartition(n))
        assert multiset_equal(base, shuffled)


def test_scale_settings_grow_with_input():
    from modaflow.session import scale_settings
    small = scale_settings(10 << 20)
    large = scale_settings(100 << 40)
    assert int(small["spark.sql.shuffle.partitions"]) == 16
    assert int(large["spark.sql.shuffle.partitions"]) == 409_600
    assert large["spark.sql.adaptive.skewJoin.enabled"] == "true"

"""Plan checks: no Python evaluation nodes, no full table funnelled into one partition,
filters pushed into the scans."""

import contextlib
import io
import re

import pytest

from tabflow.plans import sales
from tests.catalog import BATCH_JOBS

# Inputs that make a single-partition exchange bounded: one partial row per task, or k rows.
BOUNDED_INPUTS = ("HashAggregate", "ObjectHashAggregate", "SortAggregate", "TakeOrderedAndProject", "LocalLimit")


def plan_text(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain(mode="formatted")
    return out.getvalue()


@pytest.mark.parametrize("name,run", [(n, r) for n, r, _ in BATCH_JOBS], ids=[n for n, _, _ in BATCH_JOBS])
def test_plan_shape(spark, sf001, name, run):
    text = plan_text(run(spark, sf001))
    assert not re.search(r"BatchEvalPython|ArrowEvalPython|FlatMapGroupsInPandas|MapInPandas", text)
    for node, child in single_partition_exchanges(text):
        assert child.startswith(BOUNDED_INPUTS), f"{name}: exchange {node} gathers {child}"


def single_partition_exchanges(text: str):
    """(exchange id, name of its input node) for every exchange into a single partition."""
    ids = re.findall(r"\((\d+)\) (?:Shuffle)?Exchange\n(?:[^\n]+\n)*?Arguments: SinglePartition", text)
    tree = [line for line in text.split("\n\n\n")[0].splitlines() if "(" in line]
    found = []
    for i, line in enumerate(tree):
        m = re.search(r"Exchange \((\d+)\)", line)
        if m and m.group(1) in ids and i + 1 < len(tree):
            child = re.sub(r"^[\s:+\-]*", "", tree[i + 1])
            found.append((m.group(1), child))
    return found


def test_export_filter_reaches_the_scan(spark, sf001):
    text = plan_text(sales.run_discount_summary(spark, sf001))
    assert "PushedFilters: [IsNotNull(source_file), EqualTo(source_file,sales_1.csv)]" in text
    assert re.search(r"ReadSchema: struct<item_qty:int,unit_price:int,total_amount:int,source_file:string>", text)


def test_top_k_does_not_sort_the_whole_table(spark, sf001):
    text = plan_text(sales.run_top_items_by_revenue(spark, sf001))
    assert "TakeOrderedAndProject" in text


def test_detector_flags_a_whole_table_window(spark, sf001):
    from pyspark.sql import Window
    from pyspark.sql import functions as F

    numbered = sales.sales_table(spark, sf001).withColumn("n", F.row_number().over(Window.orderBy("item_id")))
    found = single_partition_exchanges(plan_text(numbered))
    assert found and not found[0][1].startswith(BOUNDED_INPUTS)
    summary = single_partition_exchanges(plan_text(sales.run_discount_summary(spark, sf001)))
    assert summary and summary[0][1].startswith("HashAggregate")

"""The links between pages: who links to whom, how much each page is referred to, where redirects lead.

A link is ``[[target]]`` or ``[[target|shown]]``. It names a page by its title;
the part after a ``#`` and the case of the first letter do not matter. Links
are joined to pages by equal names, after repeated ones are reduced.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from termweave.functions.text import trim_space
from termweave.storage import materialize, scratch_path, store

TARGET = r"\[\[([^\[\]|\r\n]+)(?=\]\]|\|)"
REDIRECT = r"^\p{IsWhite_Space}*#(?i:redirect)\p{IsWhite_Space}*" + TARGET


def page_name(title: Column) -> Column:
    """A title as links compare it: with its first character in upper case."""
    return F.concat(F.upper(F.left(title, F.lit(1))), F.substring(title, F.lit(2), F.length(title)))


def _linked_name(target: Column) -> Column:
    return page_name(trim_space(F.substring_index(target, "#", 1)))


def _ids_by_name(pages: DataFrame) -> DataFrame:
    """(name, id) of every title; pages that share one are known by the smallest id."""
    return pages.groupBy(page_name(F.col("title")).alias("name")).agg(F.min("page_id").alias("id"))


def page_links(pages: DataFrame) -> DataFrame:
    """(page_id, target_id): each pair of different pages of ``pages`` (page_id, title, text), where one links to the other."""
    targets = F.explode(F.array_distinct(F.regexp_extract_all("text", F.lit(TARGET), F.lit(1))))
    named = pages.select("page_id", targets.alias("target")).select("page_id", _linked_name(F.col("target")).alias("name"))
    found = named.where("name != ''").distinct().join(_ids_by_name(pages), "name")
    return found.where("page_id != id").select("page_id", F.col("id").alias("target_id")).distinct()


def link_rank(pages: DataFrame, links: DataFrame, damping: float = 0.85, precision: float = 1e-11) -> DataFrame:
    """(page_id, title, n_in, n_out, score) for every page, by the chance that a reader is on it.

    A reader follows one of the page's links with probability ``damping``, and else goes to any page,
    as from a page without links. Scores sum to 1. Up to a common factor they are the sum, over all
    numbers of steps, of what reaches a page along the links when every page sends out 1. Each step is
    a join and a sum of its own; steps end when what is still on its way is below ``precision`` a page.
    """
    count = lambda key, name: links.groupBy(F.col(key).alias("page_id")).agg(F.count("*").alias(name))
    n_out = materialize(count("page_id", "n_out"), "out-links")
    shares = materialize(links.join(n_out, "page_id").select("page_id", "target_id", (damping / F.col("n_out")).alias("share")), "link-shares")
    n_pages, spark, steps = pages.count(), pages.sparkSession, scratch_path(pages.sparkSession, "link-steps")
    sent, still, step = n_out.select("page_id", F.lit(1.0).alias("amount")), float(n_pages), 0
    while still > precision * n_pages:
        passed_on = shares.join(sent, "page_id").groupBy(F.col("target_id").alias("page_id")).agg(
            F.sum(F.col("share") * F.col("amount")).alias("amount")
        )
        sent = store(passed_on, f"{steps}/step={step}")
        still, step = sent.agg(F.sum("amount")).first()[0] or 0.0, step + 1
    received = spark.read.schema("page_id long, amount double").parquet(steps) if step else sent.limit(0)
    weights = pages.select("page_id", "title").join(received.groupBy("page_id").agg(F.sum("amount").alias("amount")), "page_id", "left")
    weights = materialize(weights.select("page_id", "title", (1 + F.coalesce("amount", F.lit(0.0))).alias("weight")), "weights")
    total = weights.agg(F.sum("weight")).first()[0]
    number = lambda c: F.coalesce(c, F.lit(0)).cast("long").alias(c)
    return weights.join(count("target_id", "n_in"), "page_id", "left").join(n_out, "page_id", "left").select(
        "page_id", "title", number("n_in"), number("n_out"), (F.col("weight") / F.lit(total)).alias("score")
    )


def _follow(steps: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Follow (page_id, at) pointers until they leave the table: the (page_id, at, hops) that do, and those that go round.

    Each round doubles the pointers, so a chain of n pages takes log2(n) rounds. Every round some chain
    ends; when none does, only loops are left. ``hops`` counts the pages on the way, the first included.
    """
    steps, before = steps.select("page_id", "at", F.lit(1).cast("long").alias("hops")), None
    while True:
        further = steps.select(F.col("page_id").alias("at"), F.col("at").alias("next"), F.col("hops").alias("more"), F.lit(True).alias("open"))
        joined = materialize(steps.join(further, "at", "left"), "pointers")
        still = joined.where("open").count()
        if still in (0, before):
            columns = ("page_id", "at", "hops")
            return joined.where("open is null").select(*columns), joined.where("open").select(*columns)
        before = still
        steps = joined.select(
            "page_id", F.when(F.col("open"), F.col("next")).otherwise(F.col("at")).alias("at"), (F.col("hops") + F.coalesce("more", F.lit(0))).alias("hops")
        )


def _loop_hops(steps: DataFrame) -> DataFrame:
    """(page_id, hops) for pages whose pointers ``steps`` (page_id, at) all end in loops: the different pages on the way."""
    ahead, n = steps.select("page_id", "at", F.col("page_id").alias("least")), steps.count()
    for _ in range(max(1, n).bit_length()):
        further = ahead.select(F.col("page_id").alias("at"), F.col("at").alias("next"), F.col("least").alias("other"))
        ahead = materialize(ahead.join(further, "at").select("page_id", F.col("next").alias("at"), F.least("least", "other").alias("least")), "loops")
    # After as many steps as there are pages, every pointer is on a loop, and every page of a loop is pointed at.
    on_loop = ahead.select(F.col("at").alias("page_id")).distinct().join(ahead.select("page_id", "least"), "page_id")
    sizes = on_loop.join(on_loop.groupBy("least").agg(F.count("*").alias("size")), "least").select(F.col("page_id").alias("at"), "size")
    ways, _ = _follow(steps.join(on_loop, "page_id", "left_anti"))
    entered = ways.unionByName(on_loop.select("page_id", F.col("page_id").alias("at"), F.lit(0).cast("long").alias("hops")))
    return entered.join(sizes, "at").select("page_id", (F.col("hops") + F.col("size")).alias("hops"))


def resolve_redirects(pages: DataFrame) -> DataFrame:
    """(page_id, title, status, final_id, final_title, n_hops) for each page of ``pages`` that redirects to another.

    Redirects are followed through further ones: to a page that is none ('found'), to a title that no page
    has ('missing'), or round in a loop ('loop'). ``n_hops`` counts the different redirects on the way.
    """
    target = F.regexp_extract("text", REDIRECT, 1)
    named = pages.select("page_id", _linked_name(target).alias("name"), target.alias("target")).where("target != ''")
    steps = materialize(named.join(_ids_by_name(pages), "name", "left").select("page_id", F.col("id").alias("at")), "redirects")
    ended, looping = _follow(steps)
    found = ended.select("page_id", F.when(F.col("at").isNull(), "missing").otherwise("found").alias("status"), F.col("at").alias("final_id"), "hops")
    if not looping.isEmpty():
        in_loops = materialize(steps.join(looping, "page_id", "left_semi"), "looping")
        loops = _loop_hops(in_loops).select("page_id", F.lit("loop").alias("status"), F.lit(None).cast("long").alias("final_id"), "hops")
        found = found.unionByName(loops)
    titles = pages.select("page_id", "title")
    final = titles.select(F.col("page_id").alias("final_id"), F.col("title").alias("final_title"))
    return found.join(titles, "page_id").join(final, "final_id", "left").select(
        "page_id", "title", "status", "final_id", "final_title", F.col("hops").cast("int").alias("n_hops")
    )

"""Extracts the main text of pages by inferring each host's template (Arasu and Garcia-Molina, 2003).

Tokens generated by the same part of a template occur equally often in every page, so they share an occurrence
vector and form an equivalence class. Frequent classes are nested to build the template. The gaps between them
are slots for page content, and the slot with the most non-template text is the article.

Vectors are compared by a checksum summed over pages, which avoids collecting a host's pages in a single task.
"""

from __future__ import annotations

import json
from collections.abc import Iterator
from functools import lru_cache

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from foldwise.llm.documents import text_or_empty
from foldwise.llm.markup import ROOT_ROLE, hash_token
from foldwise.llm.rows import map_rows
from foldwise.llm.slots import Page
from foldwise.llm.urls import extract_host
from foldwise.operators.lookup import lookup_join
from foldwise.session import ConfigLimit
from foldwise.sources.tables import repartition_small_scan
from foldwise.sources.workspace import materialize

# Templates with up to this many members are joined in full to every page of their host. Does not affect the output.
MAX_FULL_TEMPLATE_MEMBERS = ConfigLimit("spark.foldwise.llm.wholeTemplateMembers", 512)

_NO_HEADLINE = hash_token(0, "")
_TOKENS_SCHEMA = (
    "host string, page bigint, story bigint, headline bigint, token bigint, parent bigint, holder bigint, "
    "place bigint, n bigint, chars bigint"
)


def infer_templates(pages: DataFrame) -> DataFrame:
    """Return the valid equivalence classes of each host, inferred from all its pages.

    A class is valid if it contains an element, occurs with at least two distinct articles, and is either the root
    or nested in another valid class. There is no minimum fraction of the host's pages, so rare layouts get classes
    too. Pages without a host have no template.

    Returns:
        ``host``, ``host_pages``, ``class_id``, ``parent_class``, ``n_pages``, ``n_occurrences``, and the
        ``members`` in document order. Members with a ``holder`` are text nodes; the rest are elements.
    """

    def tokenize(rows: Iterator[dict]) -> Iterator[dict]:
        for row in rows:
            yield from (
                token | {"host": row["host"], "page": row["page"]}
                for token in Page(row["html"]).tokens()
            )

    pages_with_host = _with_hosts(pages).filter(F.col("host") != "")
    occurrences = map_rows(
        pages_with_host.select(
            "host", F.xxhash64("page_id", "html").alias("page"), "html"
        ),
        tokenize,
        _TOKENS_SCHEMA,
    )
    vectors = occurrences.groupBy("host", "token").agg(
        F.sum(F.xxhash64("page", "n").cast("decimal(20, 0)")).alias("vector"),
        F.count("*").alias("n_pages"),
        F.sum("n").alias("n_occurrences"),
        F.sum("chars").alias("chars"),
        F.sum("place").alias("place"),
        F.min("parent").alias("parent"),
        F.min("holder").alias("holder"),
        (F.min("story") != F.max("story")).alias("is_varied"),
        (F.min("headline") != F.max("headline")).alias("spans_headlines"),
        F.bool_or(F.col("headline") == _NO_HEADLINE).alias("lacks_headline"),
    )
    recurring = materialize(vectors.filter("is_varied"))
    hosts = recurring.filter(F.col("token") == ROOT_ROLE).select(
        "host", "n_pages", "spans_headlines"
    )
    frequent = lookup_join(
        recurring,
        hosts.toDF("host", "host_pages", "has_headlines"),
        ["host"],
        spread_by="token",
    ).filter(
        F.col("spans_headlines") | F.col("lacks_headline") | ~F.col("has_headlines")
    )

    members = F.sort_array(
        F.collect_list(F.struct("place", "token", "parent", "holder", "chars"))
    )
    classes = frequent.groupBy(
        "host", "host_pages", "vector", "n_pages", "n_occurrences"
    ).agg(members.alias("members"))
    valid = classes.filter(
        F.exists("members", lambda member: member["holder"].isNull())
    )
    return _nest_classes(
        materialize(
            valid.withColumn("class_id", F.col("members")[0]["token"]).drop("vector")
        )
    )


def extract_main_text(
    pages: DataFrame, templates: DataFrame | None = None
) -> DataFrame:
    """Return each row's ``page_id``, ``url``, main ``text`` and the ``n_classes`` of its host's template.

    Text blocks are separated by a blank line. Null HTML and boilerplate-only pages produce empty text. A page
    with a null URL, or the only page on its host, is extracted using just its own markup. ``templates`` is the
    output of ``infer_templates`` and is inferred from ``pages`` by default.
    """
    classes = materialize(infer_templates(pages)) if templates is None else templates

    def extract(rows: Iterator[dict]) -> Iterator[dict]:
        parse_template = lru_cache(256)(json.loads)
        for row in rows:
            template = parse_template(row["template"] or "[]")
            yield row | {
                "text": Page(row["html"]).main_text(template),
                "n_classes": row["n_classes"] or 0,
            }

    joined = _with_templates(_with_hosts(pages), classes)
    return map_rows(
        joined, extract, "page_id bigint, url string, text string, n_classes bigint"
    )


def _with_hosts(pages: DataFrame) -> DataFrame:
    df = pages.select(
        "page_id",
        "url",
        extract_host().alias("host"),
        text_or_empty("html").alias("html"),
    )
    return repartition_small_scan(df, "page_id")


def _with_templates(pages: DataFrame, classes: DataFrame) -> DataFrame:
    """Add the ``n_classes`` of each page's host, and a ``template`` with every class that could match the page.

    A host's template grows with its number of layouts. For large templates, a page gets only the classes whose
    first element it contains, so that no single row or task has to hold the full template.
    """
    is_large = F.sum(F.size("members")) > MAX_FULL_TEMPLATE_MEMBERS.of(
        pages.sparkSession
    )
    hosts = materialize(
        classes.groupBy("host").agg(
            F.count("*").alias("n_classes"), is_large.alias("is_large")
        )
    )
    # Sorts parents first: a class never occurs in more pages than its parent, and appears later in those pages.
    order = [
        (-F.col("n_pages")).alias("rarity"),
        F.col("members")[0]["place"].alias("place"),
    ]
    role = F.filter("members", lambda member: member["holder"].isNull())[0]["token"]
    entries = classes.select(
        "host",
        role.alias("role"),
        F.struct(*order, *classes.drop("host").columns).alias("entry"),
    )
    entries = lookup_join(entries, hosts, ["host"], spread_by="role")
    template_json = F.to_json(
        F.sort_array(F.collect_list("entry")), {"ignoreNullFields": "true"}
    )

    full_templates = (
        entries.filter(~F.col("is_large"))
        .groupBy("host")
        .agg(template_json.alias("template"))
    )
    joined = lookup_join(
        pages,
        materialize(hosts.join(full_templates, "host", "left")),
        ["host"],
        spread_by="page_id",
    )
    if hosts.filter("is_large").isEmpty():
        return joined

    def list_roles(rows: Iterator[dict]) -> Iterator[dict]:
        return (row | {"roles": list(Page(row["html"]).n_of_role)} for row in rows)

    joined = joined.withColumn("page", F.xxhash64("page_id", "html"))
    large_template_pages = joined.filter("is_large").select("host", "page", "html")
    roles = map_rows(
        large_template_pages,
        list_roles,
        "host string, page bigint, roles array<bigint>",
    )
    roles = roles.distinct().select("host", "page", F.explode("roles").alias("role"))
    index = materialize(entries.filter("is_large").select("host", "role", "entry"))
    matched = lookup_join(roles, index, ["host", "role"], spread_by="page")
    page_templates = materialize(
        matched.groupBy("host", "page").agg(template_json.alias("own_template"))
    )
    joined = lookup_join(joined, page_templates, ["host", "page"], spread_by="url")
    return joined.withColumn("template", F.coalesce("template", "own_template")).drop(
        "own_template"
    )


def _nest_classes(classes: DataFrame) -> DataFrame:
    """Set each class's ``parent_class`` to the class containing its first member's parent, and drop orphans."""
    lookup = classes.select(
        "host",
        F.explode("members.token").alias("parent"),
        F.col("class_id").alias("parent_class"),
    )
    joined = classes.withColumn("parent", F.col("members")[0]["parent"]).join(
        lookup, ["host", "parent"], "left"
    )
    return joined.filter(
        F.col("parent").isNull() | F.col("parent_class").isNotNull()
    ).drop("parent")

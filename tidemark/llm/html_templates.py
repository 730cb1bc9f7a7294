"""Extract the main text of web pages by inferring each host's template (Arasu and Garcia-Molina, SIGMOD 2003).

1. A token's occurrence vector holds its count on each page of its host. Spark sums the hashes of the entries, reducing
   the vector to one number regardless of page count. Frequent tokens with equal vectors form an equivalence class.
2. A class is valid if its tokens are ordered consistently across pages and nest in a single gap of one other class.
3. The valid classes nested in the root class form the template. Its text is boilerplate, and its gaps are slots.
   The article slots are the innermost ones that contain most of the prose that varies between pages.
4. A page's main text is the content of those slots.

Pages are never grouped by host. A host's row holds only its frequent tokens, a few pages' worth at most.
"""

from collections import Counter, defaultdict
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from itertools import batched

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tidemark.llm.html_tokens import (
    ARTICLE,
    CONTAINER,
    END,
    FRAME,
    HEADLINE,
    MAIN,
    TEXT,
    Token,
    tokenize,
)
from tidemark.llm.urls import extract_host
from tidemark.operators.skew import salted_lookup_join
from tidemark.sources.scratch import ScratchTable, materialize

# Minimum fraction of a class's pages that must agree on its token order and nesting.
_VALID_SHARE = 0.9
# Minimum fraction of a page's variable prose that an article slot must contain.
_ARTICLE_SHARE = 0.6
# Below this fraction of variable prose, a host's pages are treated as duplicates and no template can be inferred.
_MIN_VARYING_SHARE = 0.1
_SLICE_ROWS = 256

_OUTLINE_SCHEMA = (
    "host string, page long, sequence array<long>, "
    "tokens array<struct<key: long, parent: long, kind: int, times: int, chars: long>>"
)
_TEMPLATE_SCHEMA = (
    "host string, classes array<struct<id: long, inside: long>>, boilerplate array<long>, "
    "article_slots array<long>, headline_slots array<long>"
)


def extract_main_text(
    pages: DataFrame, templates: DataFrame | None = None
) -> DataFrame:
    """Return one row per page with ``page_id``, ``url`` and ``text``, the article's blocks joined by newlines.

    ``templates`` defaults to the result of :func:`infer_templates` on these pages. Content marked up as a menu, ad,
    form, comment or similar is excluded, even inside a slot. A page that matches no template falls back to its
    ``<article>``, then its ``<main>``, then all blocks that are not mostly links. Null or empty HTML yields an empty
    string, and pages without a host have no template. Null ids and duplicate rows are preserved, extra columns are
    ignored, and empty input produces an empty result.
    """
    templates = infer_templates(pages) if templates is None else templates
    with_host = pages.select(
        "page_id", "url", "html", extract_host(F.col("url")).alias("host")
    )
    joined = salted_lookup_join(with_host, templates.drop("classes"), ["host"])
    joined = joined.select(
        "page_id", "url", "html", "boilerplate", "article_slots", "headline_slots"
    )
    schema = pages.select("page_id", "url").schema.toDDL() + ", text string"
    return _flat_map(
        joined,
        lambda page_id, url, *page: [(page_id, url, _extract_page_text(*page))],
        schema,
    )


def infer_templates(
    pages: DataFrame, min_pages: int = 4, min_fraction: float = 0.2
) -> DataFrame:
    """Infer a template per ``host``: its nested ``classes`` and the keys of its ``boilerplate`` and article slots.

    A token is frequent if it appears on at least ``min_pages`` pages and at least ``min_fraction`` of its host's
    pages. All pages are used, without sampling.
    """
    with_host = pages.select(
        extract_host(F.col("url")).alias("host"),
        F.xxhash64("url", "html").alias("page"),
        "html",
    )
    outlines = ScratchTable(
        _flat_map(
            with_host.where(F.col("host") != ""), _build_page_outline, _OUTLINE_SCHEMA
        ),
        "outlines",
    )
    frequent_tokens = ScratchTable(
        _find_frequent_tokens(outlines, min_pages, min_fraction), "classes"
    )

    token_classes = frequent_tokens.rows.select("host", "tokens.key", "tokens.class")
    sequences = salted_lookup_join(
        outlines.rows.select("host", "sequence"),
        token_classes,
        ["host"],
        "inner",
        total=outlines.count,
    )
    valid_classes = (
        _flat_map(
            sequences,
            _find_class_layouts,
            "host string, id long, layout struct<order: array<long>, inside: long>",
        )
        .groupBy("host", "id", "layout")
        .count()
        .groupBy("host", "id")
        .agg(
            F.max_by("layout", "count").alias("layout"),
            (F.max("count") / F.sum("count")).alias("agreeing"),
        )
        .where(F.col("layout").isNotNull() & (F.col("agreeing") >= _VALID_SHARE))
        .groupBy("host")
        .agg(F.collect_list(F.struct("id", "layout.inside")).alias("classes"))
    )
    templates = materialize(
        _flat_map(
            frequent_tokens.rows.join(valid_classes, "host"),
            _build_template,
            _TEMPLATE_SCHEMA,
        ),
        "templates",
    )
    outlines.free()
    frequent_tokens.free()
    return templates


def _flat_map(
    df: DataFrame, func: Callable[..., Iterable[tuple]], schema: str
) -> DataFrame:
    """Flat-map ``func`` over the rows, passing columns as arguments and converting Arrow data in small batches."""
    row_type = pa.struct(to_arrow_schema(StructType.fromDDL(schema)))

    def map_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        chunks = (
            batch.slice(offset, _SLICE_ROWS)
            for batch in batches
            for offset in range(0, len(batch), _SLICE_ROWS)
        )
        input_rows = (
            row
            for chunk in chunks
            for row in zip(*map(_to_python_values, chunk.columns))
        )
        for results in batched(
            (result for row in input_rows for result in func(*row)), _SLICE_ROWS
        ):
            yield pa.RecordBatch.from_struct_array(pa.array(results, row_type))

    return df.mapInArrow(map_batches, schema)


def _to_python_values(column: pa.Array) -> list:
    """Like ``to_pylist``, with a fast path for int64 list columns that also converts null lists to empty lists."""
    if pa.types.is_list(column.type) and column.type.value_type == pa.int64():
        return [
            [] if keys is None else keys.tolist()
            for keys in column.to_numpy(zero_copy_only=False)
        ]
    return column.to_pylist()


def _build_page_outline(host: str, page: int, html: str | None) -> Iterator[tuple]:
    tokens = tokenize(html)
    chars_by_key = defaultdict(int)
    for token in tokens:
        chars_by_key[token.key] += token.chars
    token_counts = Counter((token.key, token.parent, token.kind) for token in tokens)
    yield host, page, [token.key for token in tokens], [
        (*token, n, chars_by_key[token[0]]) for token, n in token_counts.items()
    ]


def _find_frequent_tokens(
    outlines: ScratchTable, min_pages: int, min_fraction: float
) -> DataFrame:
    """Return each host's frequent ``tokens``. Tokens with the same occurrence vector share a ``class``."""
    token_stats = (
        outlines.rows.select("host", "page", F.inline("tokens"))
        .groupBy("host", "key", "parent", "kind")
        .agg(
            F.xxhash64(F.sum(F.xxhash64("page", "times").cast("decimal(20, 0)"))).alias(
                "class"
            ),
            F.count("*").alias("pages"),
            F.max("times").alias("most_times"),
            F.sum("chars").alias("chars"),
        )
        .where(F.col("pages") >= min_pages)
    )
    host_page_counts = outlines.rows.groupBy("host").agg(
        F.count("*").alias("host_pages")
    )
    joined = salted_lookup_join(
        token_stats,
        host_page_counts,
        ["host"],
        "inner",
        like=outlines.rows,
        total=outlines.count,
    )
    frequent_tokens = joined.where(F.col("pages") >= min_fraction * F.col("host_pages"))
    return frequent_tokens.groupBy("host").agg(
        F.collect_list(F.struct(*token_stats.columns[1:])).alias("tokens")
    )


def _find_class_layouts(
    host: str, sequence: list[int], keys: list[int], classes: list[int]
) -> Iterator[tuple]:
    """Yield the layout (token order and parent class) of each class on a page, or None if either is inconsistent."""
    class_by_key = dict(zip(keys, classes))
    class_sizes = Counter(classes)
    occurrences = defaultdict(list)
    sequence = [key for key in sequence if key in class_by_key]
    for key in sequence:
        occurrences[class_by_key[key]].append(key)
    token_order = {
        class_id: seq[: class_sizes[class_id]] for class_id, seq in occurrences.items()
    }
    invalid_ids = {
        class_id
        for class_id, seq in occurrences.items()
        if seq != token_order[class_id] * (len(seq) // class_sizes[class_id])
    }

    stack, parent_by_class = [], {}
    for key in sequence:
        if (class_id := class_by_key[key]) in invalid_ids:
            continue
        if key == token_order[class_id][0]:
            parent_id = stack[-1] if stack else None
            if parent_by_class.setdefault(class_id, parent_id) != parent_id:
                invalid_ids.add(class_id)
                continue
            stack.append(class_id)
        while stack[-1] != class_id:
            invalid_ids.add(stack.pop())
        if key == token_order[class_id][-1]:
            stack.pop()
    for class_id in occurrences:
        yield host, class_id, (
            None
            if class_id in invalid_ids
            else (token_order[class_id], parent_by_class[class_id])
        )


def _build_template(
    host: str, tokens: list[dict], classes: list[dict]
) -> Iterator[tuple]:
    """Build a host's template by nesting its valid classes and locating the article slots."""
    nested_classes = _find_nested_classes(tokens, classes)
    class_ids = {class_id for class_id, _ in nested_classes}
    template = [token for token in tokens if token["class"] in class_ids]
    root = next((token for token in template if not token["parent"]), None)
    if root is None:
        return
    # Require a majority of pages: text on fewer may be a single article served at several URLs.
    boilerplate = [
        token
        for token in template
        if token["kind"] == TEXT and 2 * token["pages"] > root["pages"]
    ]

    tokens_by_key = {token["key"]: token for token in tokens}
    variable_chars = {token["key"]: token["chars"] for token in tokens}
    for text_token in boilerplate:
        element = text_token
        while element := tokens_by_key.get(element["parent"]):
            variable_chars[element["key"]] -= text_token["chars"]
    if variable_chars[root["key"]] <= _MIN_VARYING_SHARE * root["chars"]:
        return
    slots = [
        token
        for token in template
        if token["kind"] >= FRAME
        and token["most_times"] == 1
        and variable_chars[token["key"]]
    ]
    article_slots = _find_article_slots(root, slots, variable_chars)
    # If the article itself is mostly constant, the pages are near-duplicates and their shared text is not boilerplate.
    if any(
        2 * variable_chars[key] < tokens_by_key[key]["chars"] for key in article_slots
    ):
        boilerplate = []
    headline_slots = sorted(slot["key"] for slot in slots if slot["kind"] == HEADLINE)
    yield host, nested_classes, sorted(
        token["key"] for token in boilerplate
    ), article_slots, headline_slots


def _find_nested_classes(
    tokens: list[dict], classes: list[dict]
) -> list[tuple[int, int | None]]:
    """Return the (class id, parent id) pairs reachable from the root. Text-only classes are skipped as shared data."""
    markup_class_ids = {token["class"] for token in tokens if token["kind"] != TEXT}
    candidates = sorted(
        (entry["id"], entry["inside"])
        for entry in classes
        if entry["id"] in markup_class_ids
    )
    nested_classes, frontier = [], {None}
    while children := [
        (class_id, parent_id)
        for class_id, parent_id in candidates
        if parent_id in frontier
    ]:
        nested_classes, frontier = nested_classes + children, {
            class_id for class_id, _ in children
        }
    return nested_classes


def _find_article_slots(
    page: dict, slots: list[dict], variable_chars: Mapping[int, int]
) -> list[int]:
    if article_keys := [slot["key"] for slot in slots if slot["kind"] == ARTICLE]:
        return sorted(article_keys)
    min_chars_per_page = _ARTICLE_SHARE * variable_chars[page["key"]] / page["pages"]
    containers = [slot for slot in slots if slot["kind"] in (CONTAINER, MAIN)]
    candidates = [
        slot
        for slot in containers
        if variable_chars[slot["key"]] >= min_chars_per_page * slot["pages"]
    ]
    return sorted(
        {slot["key"] for slot in candidates} - {slot["parent"] for slot in candidates}
    )


def _extract_page_text(
    html: str | None,
    boilerplate: list[int],
    article_slots: list[int],
    headline_slots: list[int],
) -> str:
    tokens = tokenize(html)
    boilerplate_keys = set(boilerplate)
    kind_by_key = {
        token.key: token.kind
        for token in tokens
        if token.kind >= FRAME and not token.furniture
    }
    region_keys = (
        (kind_by_key.keys() & article_slots)
        or {key for key, kind in kind_by_key.items() if kind == ARTICLE}
        or {key for key, kind in kind_by_key.items() if kind == MAIN}
    )
    if region_keys:
        blocks = _blocks_within(tokens, region_keys.union(headline_slots))
    else:
        blocks = (
            token
            for token in tokens
            if token.kind == TEXT and 2 * token.chars >= len(token.text)
        )
    return "\n".join(
        block.text
        for block in blocks
        if not block.furniture and block.key not in boilerplate_keys
    )


def _blocks_within(tokens: Sequence[Token], region_keys: set[int]) -> Iterator[Token]:
    depth = 0
    for token in tokens:
        if token.kind == END:
            depth -= token.parent in region_keys
        elif token.kind != TEXT:
            depth += token.key in region_keys
        elif depth:
            yield token

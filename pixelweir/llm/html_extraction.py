"""Extract the main text of web pages using a wrapper (page template) inferred from all pages of the same host."""

from collections.abc import Iterator
from functools import lru_cache, reduce
from itertools import groupby, islice

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pixelweir.llm.batches import ddl_to_arrow_schema, unpack_rows, with_fields
from pixelweir.llm.html_tokens import tokenize
from pixelweir.llm.main_text import (
    ARTICLES_PER_FIXED_TEXT,
    score_wrapper,
    extract_article_text,
)
from pixelweir.llm.staging import join_lookup, scratch_tables, materialize
from pixelweir.llm.wrappers import (
    Item,
    article_hash,
    compact_wrapper,
    from_json,
    iter_slot_texts,
    merge_layout,
    take_wrapper,
    to_json,
)

_HOST_PATTERN = r"^\s*(?:[A-Za-z][A-Za-z0-9+.-]*:)?//(?:[^/?#@]*@)?([^/?#:\s]+)"
_WRAPPER_SCHEMA = "host string, wrapper string"
_WRAPPER_ARROW_SCHEMA = pa.schema({"host": pa.string(), "wrapper": pa.string()})
# Maximum number of tasks per host in the first stage of merging partial wrappers.
_MERGE_TASKS = 256
_MAX_CACHED_HOSTS = 1000
_SLOT_TEXT_SCHEMA = "host string, place int, path bigint, text bigint, article bigint"
_TEXT_BATCH_SIZE = 20_000


def infer_wrappers(pages: DataFrame) -> DataFrame:
    """Infer a ``wrapper`` for each ``host`` from all its pages (``url``, ``html``) and return a materialized table.

    Each task aligns its input pages without a shuffle. The partial wrappers, which contain no text, are then merged
    in two stages, so even a host with a third of all pages does not cause skew. A second pass over the pages counts
    the distinct texts and articles in each slot of the merged wrapper to identify fixed template text.
    """
    host_pages = pages.select(_extract_host(), F.col("html").cast("string")).filter(
        "host is not null and html != ''"
    )
    partials = host_pages.mapInArrow(_infer_partial_wrappers, _WRAPPER_SCHEMA)
    salted = (
        partials.withColumn("salt", F.spark_partition_id() % _MERGE_TASKS)
        .repartition("host", "salt")
        .drop("salt")
    )
    with scratch_tables(pages.sparkSession, "layouts") as store:
        layouts = store(_merge_wrappers(_merge_wrappers(salted).repartition("host")))
        layouts_with_slots = layouts.join(
            _find_fixed_slots(host_pages, layouts), "host", "left"
        )
        return materialize(
            layouts_with_slots.mapInArrow(_score_wrappers, _WRAPPER_SCHEMA), "wrappers"
        )


def extract_main_text(pages: DataFrame, wrappers: DataFrame | None = None) -> DataFrame:
    """Add a ``text`` column with each page's article blocks in page order, one per line, with whitespace collapsed.

    Pass ``wrappers`` to reuse the output of ``infer_wrappers``; by default they are inferred from ``pages``. Pages
    with no host or wrapper, and subtrees missing from the wrapper, use a fallback wrapper built from the page itself.

    The text is empty if ``html`` is null or empty, or if the page has no article. Malformed markup is repaired,
    nothing is truncated, and duplicate rows get the same text. An existing ``text`` column is replaced; all other
    columns are preserved.
    """
    rows = pages.select(F.struct("*").alias("row"), _extract_host())
    wrappers = infer_wrappers(pages) if wrappers is None else wrappers
    rows = join_lookup(rows, wrappers, "host", spread_by="row.url", how="left")
    text = F.arrow_udf(_extract_batch_texts, "string")(
        F.col("row.html").cast("string"), "wrapper"
    )
    return unpack_rows(
        with_fields(rows, F.struct(text.alias("text")), ["text"]), "text"
    )


def _extract_host() -> Column:
    return F.nullif(
        F.lower(F.regexp_extract("url", _HOST_PATTERN, 1)), F.lit("")
    ).alias("host")


def _infer_partial_wrappers(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    wrappers: dict[str, Item] = {}
    for host, html in _iter_string_pairs(batches):
        wrappers[host] = merge_layout(wrappers.get(host), tokenize(html))
        if len(wrappers) == _MAX_CACHED_HOSTS:
            yield _flush_wrappers(wrappers)
    yield _flush_wrappers(wrappers)


def _merge_wrappers(partials: DataFrame) -> DataFrame:
    """Merge partial wrappers by host within each partition. Sorting keeps the merge order stable on task retries."""

    def merge_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        wrappers: dict[str, Item] = {}
        for host, rows in groupby(_iter_string_pairs(batches), key=lambda row: row[0]):
            wrappers[host] = reduce(
                take_wrapper,
                (from_json(wrapper_json) for _, wrapper_json in rows),
                None,
            )
            if len(wrappers) == _MAX_CACHED_HOSTS:
                yield _flush_wrappers(wrappers)
        yield _flush_wrappers(wrappers)

    return partials.sortWithinPartitions("host", "wrapper").mapInArrow(
        merge_partition, _WRAPPER_SCHEMA
    )


def _find_fixed_slots(pages: DataFrame, layouts: DataFrame) -> DataFrame:
    """Return each host's ``fixed`` slots, based on distinct text and article counts across all its pages."""
    schema = ddl_to_arrow_schema(_SLOT_TEXT_SCHEMA)

    def hash_texts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = _hash_slot_texts(batches)
        while chunk := list(islice(rows, _TEXT_BATCH_SIZE)):
            yield pa.record_batch(list(zip(*chunk)), schema=schema)

    rows = join_lookup(pages, layouts, "host", spread_by="html").select(
        "host", "html", "wrapper"
    )
    slots = rows.mapInArrow(hash_texts, _SLOT_TEXT_SCHEMA).groupBy(
        "host", "place", "path"
    )
    is_fixed = ARTICLES_PER_FIXED_TEXT * F.count_distinct("text") <= F.count_distinct(
        "article"
    )
    fixed_slots = slots.agg(is_fixed.alias("is_fixed")).filter("is_fixed")
    return fixed_slots.groupBy("host").agg(
        F.collect_list(F.struct("place", "path")).alias("fixed")
    )


def _hash_slot_texts(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
    @lru_cache(_MAX_CACHED_HOSTS)
    def parse_wrapper(wrapper_json: str) -> tuple[Item, dict[Item, int]]:
        wrapper = from_json(wrapper_json)
        return wrapper, {item: index for index, item in enumerate(wrapper.walk())}

    for batch in batches:
        for row in zip(*batch.columns):
            host, html, wrapper_json = (value.as_py() for value in row)
            (wrapper, item_indices), page = parse_wrapper(wrapper_json), tokenize(html)
            article_key = article_hash(page)
            for slot, path, text_hash in iter_slot_texts(wrapper, page):
                yield host, item_indices[slot], path, text_hash, article_key


def _score_wrappers(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        wrappers = []
        for wrapper_json, slots in zip(batch["wrapper"], batch["fixed"]):
            fixed_slots = [
                (slot["place"], slot["path"]) for slot in slots.as_py() or ()
            ]
            wrappers.append(
                to_json(score_wrapper(from_json(wrapper_json.as_py()), fixed_slots))
            )
        yield pa.record_batch(
            {"host": batch["host"].to_pylist(), "wrapper": wrappers},
            _WRAPPER_ARROW_SCHEMA,
        )


def _extract_batch_texts(
    batches: Iterator[tuple[pa.Array, pa.Array]],
) -> Iterator[pa.Array]:
    wrapper_cache: dict[str | None, Item | None] = {}
    for batch in batches:
        texts = []
        for html, wrapper_json in _iter_string_pairs([batch]):
            if wrapper_json not in wrapper_cache:
                if len(wrapper_cache) == _MAX_CACHED_HOSTS:
                    wrapper_cache.clear()
                wrapper_cache[wrapper_json] = wrapper_json and from_json(wrapper_json)
            texts.append(
                extract_article_text(tokenize(html or ""), wrapper_cache[wrapper_json])
            )
        yield pa.array(texts, pa.string())


def _iter_string_pairs(batches) -> Iterator[tuple[str | None, str | None]]:
    """Yield the values of two string columns, decoding one row at a time."""
    for batch in batches:
        for first, second in zip(batch[0], batch[1]):
            yield first.as_py(), second.as_py()


def _flush_wrappers(wrappers: dict[str, Item]) -> pa.RecordBatch:
    serialized = [to_json(compact_wrapper(wrapper)) for wrapper in wrappers.values()]
    batch = pa.record_batch(
        {"host": list(wrappers), "wrapper": serialized}, _WRAPPER_ARROW_SCHEMA
    )
    wrappers.clear()
    return batch

"""PII detection and redaction in a single pass of Spark SQL expressions, without a shuffle.

Candidate generators favour recall. Well-formed email addresses, IP addresses, card numbers and
international phone numbers are always reported. Other kinds are scored by gradient-boosted trees
on format and context features, then filtered by a calibrated threshold.
"""

import codecs

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillbook.llm.frames import (
    evaluate_once,
    named,
    temp_column_name,
    sanitize_text,
    with_struct_fields,
)
from tillbook.llm.pii_candidates import (
    FEATURE_VECTOR_SQL,
    PII_KINDS,
    RULE_BASED_KINDS,
    candidates,
    prefix_scan,
)
from tillbook.llm.pii_model import SpanModel, default_span_model


def detect_pii(
    docs: DataFrame, model: SpanModel | None = None, *, text_column: str = "text"
) -> DataFrame:
    """Add a ``spans`` column with the PII detected in each text.

    Each span has a ``kind``, ``start`` and exclusive ``end`` offsets in code points, and a
    ``probability``. Spans are sorted by start, longest first. Spans of the ``RULE_BASED_KINDS``
    have probability 1 and are always reported, even if they overlap. Any other span is dropped if
    an earlier span contains it.

    Null or empty text has no spans. Rows are processed independently, so duplicates are preserved
    and empty input produces empty output. An existing ``spans`` column is overwritten and all other
    columns are preserved. Texts of any length are scanned in full.
    """
    model = model or default_span_model(docs.sparkSession)
    candidates_column = temp_column_name()
    candidates_df = docs.withColumn(
        candidates_column, evaluate_once(sanitize_text(text_column), candidates)
    )
    scored_spans = F.expr(
        f"""transform({candidates_column}, span -> named_struct(
            'kind', span.kind, 'start', span.start, 'end', span.end,
            'probability', if(span.kind in {RULE_BASED_KINDS}, 1d,
                transform(array({FEATURE_VECTOR_SQL}), features -> {model.probability})[0])))"""
    )
    thresholds = {**model.thresholds, **dict.fromkeys(RULE_BASED_KINDS, 0.0)}
    thresholds = F.map_from_arrays(
        F.lit(list(thresholds)), F.lit(list(thresholds.values()))
    )
    accepted_spans = F.filter(
        scored_spans,
        lambda span: span["probability"] >= F.try_element_at(thresholds, span["kind"]),
    )
    spans = evaluate_once(_sort_spans(accepted_spans), _drop_nested_spans)
    return with_struct_fields(candidates_df, F.struct(spans.alias("spans"))).drop(
        candidates_column
    )


def redact_pii(
    docs: DataFrame, model: SpanModel | None = None, *, text_column: str = "text"
) -> DataFrame:
    """Run ``detect_pii`` and replace each span in the text with a tag such as ``[EMAIL]``.

    Overlapping spans are merged under the tag of the first. Text without spans, including null
    text, is unchanged. The offsets in ``spans`` refer to the original text.
    """
    spans = F.col("spans")

    def replace_spans(inputs: Column) -> Column:
        # UTF-32 has a fixed four bytes per code point, so slicing does not rescan the text.
        def slice_text(start: Column, end: Column) -> Column:
            utf32_slice = F.substring(inputs["wide"], start * 4 + 1, (end - start) * 4)
            # The decoder strips one leading BOM, so prepend one to preserve any BOM in the text.
            return F.decode(F.concat(F.lit(codecs.BOM_UTF32_BE), utf32_slice), "UTF-32")

        def render_gap_and_tag(span: Column, i: Column) -> Column:
            prev_end = F.coalesce(F.get(inputs["reach"], i - 1), F.lit(0))
            tag = F.concat(F.lit("["), F.upper(span["kind"]), F.lit("]"))
            return F.when(
                span["start"] >= prev_end,
                F.concat(slice_text(prev_end, span["start"]), tag),
            )

        suffix = slice_text(
            F.array_max(inputs["reach"]), F.shiftright(F.length(inputs["wide"]), 2)
        )
        return F.concat(
            F.array_join(F.transform(spans, render_gap_and_tag), ""), suffix
        )

    utf32_text = F.encode(sanitize_text(text_column), "UTF-32")
    redacted = evaluate_once(
        F.struct(utf32_text.alias("wide"), _running_max_end(spans).alias("reach")),
        replace_spans,
    )
    detected_df = detect_pii(docs, model, text_column=text_column)
    return detected_df.withColumn(
        text_column, F.when(F.size(spans) > 0, redacted).otherwise(named(text_column))
    )


def _sort_spans(spans: Column) -> Column:
    def with_sort_key(span: Column) -> Column:
        return F.struct(
            span["start"].alias("start"),
            (-span["end"]).alias("shortness"),
            F.array_position(F.lit(list(PII_KINDS)), span["kind"]).alias("precedence"),
            span.alias("span"),
        )

    return F.sort_array(F.transform(spans, with_sort_key))["span"]


def _running_max_end(spans: Column) -> Column:
    """Return the inclusive running maximum of the spans' end offsets."""
    return prefix_scan(spans["end"], F.greatest)


def _drop_nested_spans(spans: Column) -> Column:
    def filter_spans(max_ends: Column) -> Column:
        return F.filter(
            spans,
            lambda span, i: span["kind"].isin(*RULE_BASED_KINDS)
            | (span["end"] > F.coalesce(F.get(max_ends, i - 1), F.lit(0))),
        )

    return evaluate_once(_running_max_end(spans), filter_spans)

"""PII detection and redaction using regex patterns and a semi-Markov conditional random field.

Pattern matches always take precedence. The model scores each candidate segment as a whole,
predicts boundaries and entity types jointly, and adds what the patterns miss: obfuscated emails,
local phone numbers, card numbers adjacent to other digits, IDs, secrets, names, street addresses
and birth dates. Scanning requires no shuffle.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit, xxhash64

from reelmill.executors import Batches, map_batches
from reelmill.llm.batches import bounds_of, portions, text_slices
from reelmill.llm.corpus import original_columns, select_texts, select_texts_with_row
from reelmill.llm.pii_examples import Example, generate_synthetic_examples
from reelmill.llm.pii_patterns import PATTERN_KINDS, Span, find_pattern_spans
from reelmill.llm.pii_segments import ANCHOR, extract_candidates, find_anchor_windows
from reelmill.llm.semi_crf import SemiCrf

TRAINING_PASSAGES = 2000
PASSAGE_CHARS = 32
DECODED_CHARS = 100_000

_SPANS_SQL_TYPE = (
    "array<struct<kind: string, start: bigint, end: bigint, by_pattern: boolean>>"
)
_SPANS_ARROW_TYPE = pa.list_(
    pa.struct(
        {"kind": "string", "start": "int64", "end": "int64", "by_pattern": "bool"}
    )
)


@dataclass(frozen=True)
class PiiModel:
    """A fitted model where label n maps to ``kinds[n - 1]``. Training data bounds its size."""

    kinds: tuple[str, ...]
    crf: SemiCrf

    @classmethod
    def fit(
        cls, examples: Iterable[Example], penalty: float = 0.05, steps: int = 40
    ) -> PiiModel:
        """Train on short annotated texts, ignoring spans that aren't candidate segments."""
        texts, annotations = zip(*examples)
        extra_kinds = {span.kind for spans in annotations for span in spans} - set(
            PATTERN_KINDS
        )
        kinds = (*PATTERN_KINDS, *sorted(extra_kinds))
        labels = {
            (text_idx, span.start, span.end): kinds.index(span.kind) + 1
            for text_idx, spans in enumerate(annotations)
            for span in _drop_overlapping_spans(spans, taken=[])
        }
        segments, *locations = extract_candidates(texts)
        gold = np.array(
            [labels.get(key, 0) for key in zip(*(a.tolist() for a in locations))], int
        )
        return cls(kinds, SemiCrf.fit(segments, gold, len(kinds) + 1, penalty, steps))

    def predict(self, texts: Sequence[str]) -> list[list[Span]]:
        """Return the entities in each text's highest-scoring segmentation, using only the CRF."""
        predictions: list[list[Span]] = [[] for _ in texts]
        windows = [
            (text_idx, window)
            for text_idx, text in enumerate(texts)
            for window in find_anchor_windows(text)
        ]
        sizes = np.array([window.end - window.start for _, window in windows], int)
        for batch_slice in portions(bounds_of(sizes), DECODED_CHARS):
            batch = windows[batch_slice]
            segments, *locations = extract_candidates(
                [texts[i][w.start : w.end] for i, w in batch]
            )
            labels = self.crf.decode(segments)
            for label, window_idx, start, end in (
                np.array([labels, *locations]).T[labels > 0].tolist()
            ):
                text_idx, window = batch[window_idx]
                if window.start + start in window.own:
                    span = Span(
                        self.kinds[label - 1], window.start + start, window.start + end
                    )
                    predictions[text_idx].append(span)
        return predictions

    def scan(
        self, texts: pa.Array
    ) -> Iterator[tuple[int, str, list[Span], list[Span]]]:
        """Yield (row index, text, pattern spans, extra model spans) per text with an anchor."""
        indices = pc.indices_nonzero(pc.match_substring_regex(texts, ANCHOR))
        anchored = texts.take(indices).to_pylist()
        for row_idx, text, predicted in zip(
            indices.to_pylist(), anchored, self.predict(anchored)
        ):
            pattern_spans = find_pattern_spans(text)
            yield row_idx, text, pattern_spans, _drop_overlapping_spans(
                predicted, taken=pattern_spans
            )


def train_pii_model(docs: DataFrame, num_passages: int = TRAINING_PASSAGES) -> PiiModel:
    """Train on synthetic examples built from up to ``num_passages`` passages, one per document.

    Documents and passages are sampled by hash, so the model is independent of row order.
    If annotated texts are available, use :meth:`PiiModel.fit` instead.
    """
    start_expr = f"1 + int(pmod(draw, greatest(length(text) - {PASSAGE_CHARS}, 1)))"
    hashed_df = select_texts(docs).withColumn("draw", xxhash64("doc_id"))
    passages_df = hashed_df.selectExpr(
        "draw", f"substring(text, {start_expr}, {PASSAGE_CHARS}) AS passage"
    )
    # Drop truncated words and possible parts of unlabelled entities, which would mislead the model.
    clean_expr = r"regexp_replace(passage, r'^\S*|\S*$|\S*[0-9@=]\S*', '')"
    rows = (
        passages_df.orderBy("draw", "passage")
        .limit(num_passages)
        .selectExpr(clean_expr)
        .collect()
    )
    return PiiModel.fit(
        generate_synthetic_examples([row[0] for row in rows], num_passages)
    )


def find_pii(docs: DataFrame, model: PiiModel) -> DataFrame:
    """Return each row's ``doc_id`` and ``spans``, with spans in ``model.kinds``, then start order.

    Each span has a ``kind``, a ``start`` and an exclusive ``end`` in code points, and a
    ``by_pattern`` flag for regex matches. Model spans never overlap other spans.
    Null or empty texts have no spans. Null and duplicate IDs are passed through.
    Long texts are scanned in full, other columns are ignored, and empty input returns no rows.
    """
    broadcast_model = docs.sparkSession.sparkContext.broadcast(model)
    kind_order = {kind: i for i, kind in enumerate(model.kinds)}

    def detect_spans(batches: Batches) -> Batches:
        for batch in text_slices(batches):
            spans: list[Sequence[tuple]] = [()] * len(batch)
            for row_idx, _, pattern_spans, model_spans in broadcast_model.value.scan(
                batch["text"]
            ):
                row_spans = [(*span, True) for span in pattern_spans] + [
                    (*span, False) for span in model_spans
                ]
                spans[row_idx] = sorted(
                    row_spans, key=lambda span: (kind_order[span[0]], span[1])
                )
            yield pa.record_batch(
                {"doc_id": batch["doc_id"], "spans": pa.array(spans, _SPANS_ARROW_TYPE)}
            )

    return map_batches(
        select_texts(docs), detect_spans, f"doc_id bigint, spans {_SPANS_SQL_TYPE}"
    )


def redact_pii(docs: DataFrame, model: PiiModel) -> DataFrame:
    """Replace each :func:`find_pii` span with a tag like [EMAIL], keeping all rows and columns.

    Overlapping spans merge into one tag. If present, ``n_chars`` is recomputed for redacted texts.
    Rows without spans, including null and empty texts, are unchanged.
    IDs aren't used, so they may be null or duplicated.
    Long texts are scanned in full, other columns may have any name, and empty input returns no rows.
    """
    broadcast_model = docs.sparkSession.sparkContext.broadcast(model)
    input_df = select_texts_with_row(docs).select(
        col("row.text"), col("row").withField("text", lit(0)).alias("row")
    )

    def redact(batches: Batches) -> Batches:
        for batch in text_slices(batches):
            changed = np.zeros(len(batch), bool)
            masked_texts = []
            for row_idx, text, pattern_spans, model_spans in broadcast_model.value.scan(
                batch["text"]
            ):
                if pattern_spans or model_spans:
                    changed[row_idx] = True
                    masked_texts.append(_mask_spans(text, pattern_spans + model_spans))
            replacements = pa.array(masked_texts, batch["text"].type)
            texts = pc.replace_with_mask(batch["text"], changed, replacements)
            yield pa.record_batch(
                {"text": texts, "row": batch["row"], "changed": changed}
            )

    redacted_df = map_batches(
        input_df, redact, f"{input_df.schema.toDDL()}, changed boolean"
    )
    n_chars_expr = "if(changed, length(text), row.n_chars)"
    return redacted_df.selectExpr(
        *original_columns(docs, text="text", n_chars=n_chars_expr)
    )


def _drop_overlapping_spans(spans: Sequence[Span], taken: Sequence[Span]) -> list[Span]:
    """Drop spans that overlap a span in ``taken`` or a previously accepted span."""
    covered = bytearray(max((span.end for span in (*spans, *taken)), default=0))
    accepted = []
    for i, span in enumerate((*taken, *spans)):
        if i >= len(taken):
            if covered.find(1, span.start, span.end) >= 0:
                continue
            accepted.append(span)
        covered[span.start : span.end] = b"\1" * (span.end - span.start)
    return accepted


def _mask_spans(text: str, spans: list[Span]) -> str:
    parts, cursor = [], 0
    for kind, start, end in sorted(spans, key=lambda span: (span.start, -span.end)):
        if start >= cursor:
            parts += [text[cursor:start], f"[{kind.upper()}]"]
        cursor = max(cursor, end)
    return "".join(parts) + text[cursor:]

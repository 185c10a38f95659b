"""PII span selection: combine all strict matches with the candidates accepted by the classifier."""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import batched

import numpy as np

from filingtone.llm.pii.boosting import (
    BoostedTrees,
    calibrate,
    sigmoid,
    threshold_for_precision,
)
from filingtone.llm.pii.features import extract_features
from filingtone.llm.pii.patterns import KINDS, Span, find_candidates, find_strict_spans

_CANDIDATES_PER_BATCH = 4096
_CALIBRATION_SHARE = 4


def _label_candidates(
    examples: Iterable[tuple[str, list[Span]]],
) -> Iterator[tuple[list[float], bool, str, bool]]:
    """Yield ``(features, label, kind, is_held_out)`` for each candidate that overlaps an annotated span."""
    for index, (text, spans) in enumerate(examples):
        annotated_spans = set(spans)
        is_annotated = np.zeros(len(text), bool)
        for span in spans:
            is_annotated[span.start : span.end] = True
        for span in find_candidates(text):
            if is_annotated[span.start : span.end].any():
                yield extract_features(
                    text, span
                ), span in annotated_spans, span.kind, index % _CALIBRATION_SHARE == 0


@dataclass(frozen=True)
class SpanSelector:
    """Selects all strict matches, plus candidates whose calibrated probability meets the threshold for their kind.

    Overlapping candidates are resolved by highest probability, then longest span, then earliest start. A candidate
    is dropped if it is fully covered by strict matches or overlaps a strict match of the same kind.
    """

    trees: BoostedTrees
    calibration: np.ndarray
    thresholds: dict[str, float]

    @classmethod
    def fit(
        cls, examples: Iterable[tuple[str, list[Span]]], precision: float = 0.98
    ) -> "SpanSelector":
        """Train on texts with annotated spans, where the kind ``harmless`` marks a hard negative.

        A quarter of the texts are held out to calibrate probabilities and tune per-kind thresholds for ``precision``.
        """
        columns = list(map(np.array, zip(*_label_candidates(examples), strict=True)))
        if not columns or len(set(columns[-1])) < 2:
            raise ValueError(
                "Too few marked spans have a candidate to train on some and calibrate on others."
            )
        features, labels, kinds, is_held_out = columns
        trees = BoostedTrees.fit(features[~is_held_out], labels[~is_held_out])
        margins, labels, kinds = (
            trees.margins(features[is_held_out]),
            labels[is_held_out],
            kinds[is_held_out],
        )
        calibration = calibrate(margins, labels)
        probabilities = sigmoid(np.polyval(calibration, margins))
        thresholds = {
            kind: threshold_for_precision(
                probabilities[kinds == kind], labels[kinds == kind], precision
            )
            for kind in KINDS
        }
        return cls(trees, calibration, thresholds)

    def _accepted(
        self, text: str, candidates: list[Span]
    ) -> Iterator[tuple[Span, float]]:
        for spans in batched(candidates, _CANDIDATES_PER_BATCH):
            margins = self.trees.margins(
                np.array([extract_features(text, span) for span in spans])
            )
            scored = zip(
                spans,
                sigmoid(np.polyval(self.calibration, margins)).tolist(),
                strict=True,
            )
            yield from (
                (span, probability)
                for span, probability in scored
                if probability >= self.thresholds[span.kind]
            )

    def spans(self, text: str) -> dict[Span, float | None]:
        """Map each selected span to its probability (None for strict matches), ordered by kind and start offset."""
        selected = dict.fromkeys(find_strict_spans(text))
        accepted = dict(
            self._accepted(
                text, [span for span in find_candidates(text) if span not in selected]
            )
        )
        # For each character, track a bitmask of strict match kinds and whether a selected candidate covers it.
        strict_mask = np.zeros(len(text), np.uint8)
        candidate_mask = np.zeros(len(text), bool)
        for kind, start, end in selected:
            strict_mask[start:end] |= 1 << KINDS.index(kind)
        for span in sorted(
            accepted,
            key=lambda span: (-accepted[span], span.start - span.end, span.start),
        ):
            span_slice = slice(span.start, span.end)
            if not (
                candidate_mask[span_slice].any()
                or strict_mask[span_slice].all()
                or (strict_mask[span_slice] >> KINDS.index(span.kind) & 1).any()
            ):
                selected[span], candidate_mask[span_slice] = accepted[span], True
        return {
            span: selected[span]
            for span in sorted(
                selected, key=lambda span: (KINDS.index(span.kind), span.start)
            )
        }

    def redacted(self, text: str) -> str:
        """Return the text with each span, or group of overlapping spans, replaced by its kind, e.g. ``[EMAIL]``."""
        parts, position = [], 0
        for kind, start, end in sorted(
            self.spans(text), key=lambda span: (span.start, -span.end)
        ):
            if start >= position:
                parts += [text[position:start], f"[{kind.upper()}]"]
            position = max(position, end)
        return "".join(parts) + text[position:]

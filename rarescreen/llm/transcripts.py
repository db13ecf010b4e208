"""Parse raw chat transcripts into turns and render them in a uniform format.

Scraped chats have inconsistent, missing and quoted speaker markers, so lines cannot be classified
independently. A hidden Markov model has two states per role, one for a line that opens a turn and
one for a line that continues it, and emits the features of ``transcript_lines``. Viterbi decodes
the most likely state sequence. Fitting is one distributed count; parsing needs no shuffle.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_type

from rarescreen.functions.columns import named
from rarescreen.llm.corpus import (
    iter_rows,
    sum_batch_counts,
    text_or_empty,
    unnest_rows,
)
from rarescreen.llm.transcript_lines import (
    ROLES,
    Context,
    Line,
    Marker,
    Shape,
    featurize_lines,
)

# State 2r opens a turn of role r, and state 2r + 1 continues it.
NUM_STATES = 2 * len(ROLES)
_OPENING = slice(0, None, 2)
_CONTINUING = slice(1, None, 2)
# Column offsets into the count matrix. Each state's row holds its start count, transition counts,
# (marker, context) emission counts and shape emission counts, in that order.
_NEXT, _CUE, _SHAPE, _WIDTH = np.cumsum(
    [1, NUM_STATES, len(Marker) * len(Context), len(Shape)]
)
_TURNS_TYPE = pa.list_(pa.struct([("role", pa.string()), ("text", pa.string())]))


@dataclass(frozen=True)
class TurnModel:
    """A hidden Markov model stored as unnormalized counts."""

    counts: np.ndarray

    @classmethod
    def prior(cls) -> TurnModel:
        """Return the smoothing pseudo-counts, which alone can parse well-marked transcripts."""
        counts = np.full((NUM_STATES, _WIDTH), 0.01)
        starts, transitions, cues, shapes = np.split(
            counts, [_NEXT, _CUE, _SHAPE], axis=1
        )
        system, user, assistant, tool = range(0, NUM_STATES, 2)
        starts[[system, user, assistant]], starts[_CONTINUING] = [[2], [6], [1]], 0
        likely_next = {system: user, user: assistant, assistant: user, tool: assistant}
        markers = np.full((NUM_STATES, len(Marker)), 1e-4)
        contexts = np.ones((NUM_STATES, len(Context)))
        for role, state in enumerate(likely_next):
            transitions[state : state + 2] = np.tile([0.2, 0], len(ROLES))
            transitions[state : state + 2, [state + 1, likely_next[state]]] = 5
            markers[state, [Marker.USUAL_SYSTEM + role, Marker.ODD_SYSTEM + role]] = (
                1,
                0.02,
            )
        markers[user, Marker.FIRST] = markers[assistant, Marker.SECOND] = 0.3
        markers[_OPENING, Marker.NONE], markers[_CONTINUING, Marker.NONE] = 0.05, 1
        markers[_CONTINUING, Marker.STRAY] = markers[
            _CONTINUING, Marker.ODD_SYSTEM :
        ] = 0.01
        (
            contexts[_OPENING, Context.GLUED],
            contexts[_CONTINUING, Context.AFTER_BLANK],
        ) = (0.05, 0.3)
        cues[:] = (markers[:, :, None] * contexts[:, None, :]).reshape(NUM_STATES, -1)
        shapes[:], shapes[_OPENING, : Shape.LIST] = 2, 1e-6
        return cls(counts)

    def scores(
        self, lines: Sequence[Line]
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return start, transition ``[state, next]`` and emission ``[line, state]`` log probs."""
        starts, transitions, cues, shapes = np.split(
            self.counts, [_NEXT, _CUE, _SHAPE], axis=1
        )
        cue_ids, shape_ids = _encode_observations(lines)
        emissions = (
            _log_probabilities(cues)[:, cue_ids]
            + _log_probabilities(shapes)[:, shape_ids]
        )
        return (
            _log_probabilities(starts.T)[0],
            _log_probabilities(transitions),
            emissions.T,
        )

    def turns(self, transcript: str) -> list[tuple[str, str]]:
        """Return each turn's role and text, stripped of its marker and surrounding blank lines."""
        lines, turns = featurize_lines(transcript), []
        for line, state in zip(lines, viterbi(*self.scores(lines)) if lines else []):
            if state % 2:
                turns[-1][1].append(line.text)
            else:
                turns.append((ROLES[state // 2], [line.speech]))
        return [(role, "\n".join(texts).strip("\n")) for role, texts in turns]


def viterbi(
    starts: np.ndarray, transitions: np.ndarray, emissions: np.ndarray
) -> list[int]:
    """Decode the most likely states from ``TurnModel.scores``. Ties go to the lower state."""
    best_scores = starts + emissions[0]
    backpointers = np.zeros(emissions.shape, np.int8)
    for step in range(1, len(emissions)):
        candidate_scores = best_scores[:, None] + transitions
        backpointers[step] = candidate_scores.argmax(axis=0)
        best_scores = candidate_scores.max(axis=0) + emissions[step]
    path = [int(best_scores.argmax())]
    for prev_states in backpointers[:0:-1]:
        path.append(int(prev_states[path[-1]]))
    return path[::-1]


def fit_turn_model(
    labelled_df: DataFrame, text_col: str = "transcript", openings_col: str = "openings"
) -> TurnModel:
    """Fit a model by adding the counts from all labelled transcripts to the prior.

    ``openings_col`` is an ``array<struct<line, role>>`` of the zero-based lines that open turns.
    Turns with a null or unknown role and rows without openings are ignored.
    """

    def count_batch(batch: pa.RecordBatch) -> np.ndarray:
        counts = np.zeros((NUM_STATES, _WIDTH))
        for transcript, openings in iter_rows([batch]):
            roles = {
                opening["line"]: opening["role"]
                for opening in openings or []
                if opening
            }
            _update_counts(counts, featurize_lines(transcript), roles)
        return counts.ravel()

    df = labelled_df.select(
        _to_valid_utf8(text_col).alias("text"), named(openings_col).alias("openings")
    )
    totals = sum_batch_counts(df, count_batch, NUM_STATES * _WIDTH).reshape(
        NUM_STATES, _WIDTH
    )
    return TurnModel(TurnModel.prior().counts + totals)


def parse_transcripts(
    transcripts: DataFrame, model: TurnModel | None = None, text_col: str = "transcript"
) -> DataFrame:
    """Add the parsed ``turns`` (role and text) and their ChatML rendering, ``chat``, to each row.

    ``model`` defaults to the prior. A null or blank transcript has no turns and an empty
    ``chat``. Text before the first marker also forms a turn, most likely the user's.
    """
    model = model or TurnModel.prior()

    @F.arrow_udf(from_arrow_type(_TURNS_TYPE))
    def parse_turns(texts: pa.Array) -> pa.Array:
        return pa.array([model.turns(text.as_py()) for text in texts], _TURNS_TYPE)

    df = transcripts.select(
        F.struct("*").alias("row"), parse_turns(_to_valid_utf8(text_col)).alias("turns")
    )
    return unnest_rows(
        df, {"turns": F.col("turns"), "chat": render_chatml(F.col("turns"))}
    )


def render_chatml(turns: Column) -> Column:
    """Render turns as ChatML, escaping control tokens with a space to prevent turn injection."""

    def render_turn(turn: Column) -> Column:
        text = F.replace(text_or_empty(turn["text"]), F.lit("<|im_"), F.lit("< |im_"))
        return F.format_string("<|im_start|>%s\n%s<|im_end|>\n", turn["role"], text)

    return F.array_join(F.transform(turns, render_turn), "")


def _to_valid_utf8(text_col: str) -> Column:
    return F.make_valid_utf8(text_or_empty(text_col))


def _encode_observations(lines: Sequence[Line]) -> tuple[list[int], list[int]]:
    cue_ids = [line.marker * len(Context) + line.context for line in lines]
    return cue_ids, [int(line.shape) for line in lines]


def _log_probabilities(counts: np.ndarray) -> np.ndarray:
    with np.errstate(divide="ignore"):
        return np.log(counts / counts.sum(axis=1, keepdims=True))


def _update_counts(
    counts: np.ndarray, lines: Sequence[Line], roles: Mapping[int, str | None]
) -> None:
    state = None
    for line, cue_id, shape_id in zip(lines, *_encode_observations(lines)):
        prev_state = state
        if line.number in roles:
            state = (
                2 * ROLES.index(roles[line.number])
                if roles[line.number] in ROLES
                else None
            )
        elif state is not None:
            state |= 1
        if state is None:
            continue
        counts[state, _CUE + cue_id] += 1
        counts[state, _SHAPE + shape_id] += 1
        if prev_state is not None:
            counts[prev_state, _NEXT + state] += 1
        elif line.context == Context.START:
            counts[state, 0] += 1

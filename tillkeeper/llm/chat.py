"""Parse loosely formatted transcripts into chat turns in a canonical format.

Speaker markers are unreliable: they may be missing, quoted, or name a person instead of a role.
Each line is therefore an observation in a hidden Markov model whose states encode the speaker role
and whether the line starts a turn. Viterbi decoding finds the most likely state sequence.
"""

import re
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillkeeper.llm.arrays import sizes_to_offsets
from tillkeeper.llm.batches import annotate, batch_builder, iter_text_chunks, valid_text

# Each role and its common speaker aliases.
ROLE_ALIASES = {
    "system": ("system", "sys", "instructions", "context"),
    "user": (
        "user",
        "human",
        "customer",
        "client",
        "q",
        "question",
        "instruction",
        "prompt",
    ),
    "assistant": (
        "assistant",
        "ai",
        "bot",
        "agent",
        "model",
        "a",
        "answer",
        "response",
    ),
    "tool": ("tool", "function", "observation"),
}
ROLES = tuple(ROLE_ALIASES)
TURN_START = "<|im_start|>"
TURN_END = "<|im_end|>"

# Regex templates for a speaker marker at the start of a line; {0} is the speaker name.
_MARKER_TEMPLATES = (
    r"<\|im_start\|>{0}$",
    r"<\|{0}\|>",
    r"<{0}>",
    r"\[{0}\]:?",
    r"\*\*{0}(?::\*\*|\*\*:)",
    r"#+ {0}(?::|$)",
    r"{0}:(?= |$)",
)
_SPEAKER_PATTERN = r"([^\W\d_]\w{0,19}(?: \w{1,20})?)"
_MARKER_REGEX = re.compile(
    "(?:"
    + "|".join(template.format(_SPEAKER_PATTERN) for template in _MARKER_TEMPLATES)
    + ") ?"
)
_ROLE_BY_ALIAS = {
    alias: role
    for role, aliases in enumerate(ROLE_ALIASES.values())
    for alias in aliases
}

# State 2r begins a turn of role r, and state 2r + 1 continues it.
_N_STATES = 2 * len(ROLES)

# Marker feature: a known role (0 to 3), the first unknown speaker, another unknown speaker, a
# likely quoted marker, no marker on this line, or no marker anywhere in the transcript.
_FIRST_NAME, _OTHER_NAME, _QUOTED, _UNMARKED, _NEVER_MARKED = range(
    len(ROLES), len(ROLES) + 5
)
# Layout feature: blank line, paragraph continuation, or paragraph start in one of 8 size buckets.
_BLANK, _INSIDE, _PARAGRAPH = range(3)
# Offsets of the marker, layout and question-mark features in the combined symbol space.
_FEATURE_OFFSETS = sizes_to_offsets([_NEVER_MARKED + 1, _PARAGRAPH + 8, 2])


@dataclass(frozen=True)
class RoleModel:
    """Transition and emission log probabilities. The last transition row is for the start state."""

    transitions: np.ndarray
    emissions: np.ndarray

    @classmethod
    def from_counts(cls, counts: np.ndarray | int = 0) -> "RoleModel":
        """Build a model from counts smoothed with a prior. The prior alone gives a usable model."""
        tables = np.split(
            _prior_counts() + counts, _N_STATES + _FEATURE_OFFSETS[:-1], axis=1
        )
        transitions, *emissions = (
            np.log(table / table.sum(1, keepdims=True)) for table in tables
        )
        return cls(
            np.where(_allowed_transitions(), transitions, -np.inf),
            np.hstack(emissions)[:-1],
        )

    def likeliest_states(self, symbols: np.ndarray) -> list[int]:
        """Return the Viterbi path, given one row of symbols per line. Ties go to the lower state."""
        emission_scores = self.emissions.T[symbols].sum(axis=1)
        best_scores = self.transitions[-1] + emission_scores[0]
        transitions = self.transitions[:-1].T
        backpointers = []
        for line_scores in emission_scores[1:]:
            path_scores = transitions + best_scores
            backpointers.append(path_scores.argmax(axis=1).tolist())
            best_scores = path_scores.max(axis=1) + line_scores
        states = [int(best_scores.argmax())]
        for previous in reversed(backpointers):
            states.append(previous[states[-1]])
        return states[::-1]


def train(labelled: DataFrame) -> RoleModel:
    """Fit a model by counting transitions and emissions over (text, turns) rows in parallel.

    `turns` lists the (role, n_lines) of each turn in the text. Rows where it is null, contains an
    unknown role or does not sum to the text's line count are skipped.
    """
    build_batch = batch_builder("cell int, count long")

    def count_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros_like(_prior_counts(), np.int64)
        for chunk in iter_text_chunks(batches):
            for row in chunk.to_pylist():
                lines = (row["text"] or "").split("\n")
                if states := _labelled_states(row["turns"] or [], len(lines)):
                    np.add.at(counts, ([_N_STATES, *states[:-1]], states), 1)
                    np.add.at(
                        counts,
                        (np.c_[states], _N_STATES + _extract_observations(lines)[0]),
                        1,
                    )
        yield build_batch(np.flatnonzero(counts), counts[counts > 0])

    partial_counts = labelled.select("turns", valid_text()).mapInArrow(
        count_partition, "cell int, count long"
    )
    counts = np.zeros_like(_prior_counts())
    for cell, total in partial_counts.groupBy("cell").agg(F.sum("count")).collect():
        counts.flat[cell] = total
    return RoleModel.from_counts(counts)


def format_transcripts(
    transcripts: DataFrame,
    model: RoleModel | None = None,
    keep: Sequence[str] = ("conv_id",),
) -> DataFrame:
    """Parse each `text`; return the `keep` columns plus `turns`, `rendered` and `assistant_spans`.

    `rendered` is ChatML. The spans are zero-based, end-exclusive character ranges covering the
    assistant's content and end token, for loss masking. Control tokens inside a turn are escaped
    to prevent turn injection. A null or blank text has no turns and renders as an empty string.
    Texts are never truncated, and ties between equally likely roles are broken by `ROLES` order.
    Duplicate rows and null ids are preserved, empty input gives empty output, and columns not in
    `keep` are dropped.
    """
    model = model or RoleModel.from_counts()

    def format_chunk(chunk: pa.RecordBatch) -> tuple:
        parsed = [
            parse_transcript(text or "", model) for text in chunk["text"].to_pylist()
        ]
        return parsed, *zip(*map(render, parsed))

    added_ddl = (
        "turns array<struct<role string, content string>>, rendered string, "
        "assistant_spans array<struct<start long, end long>>"
    )
    return annotate(transcripts, format_chunk, added_ddl, keep)


def parse_transcript(text: str, model: RoleModel) -> list[tuple[str, str]]:
    """Parse a transcript into (role, content) turns, stripping markers and outer whitespace."""
    if not text.strip():
        return []
    lines = text.strip().replace("\r\n", "\n").split("\n")
    symbols, marker_ends = _extract_observations(lines)
    turns: list[tuple[str, list[str]]] = []
    for line, marker_end, state in zip(
        lines, marker_ends, model.likeliest_states(symbols)
    ):
        if state % 2:
            turns[-1][1].append(line)
        else:
            turns.append((ROLES[state // 2], [line[marker_end:]]))
    return [
        (role, "\n".join(turn_lines).strip().removesuffix(TURN_END).rstrip())
        for role, turn_lines in turns
    ]


def render(turns: Iterable[tuple[str, str]]) -> tuple[str, list[tuple[int, int]]]:
    """Render (role, content) turns as ChatML; return the text and the assistant spans."""
    parts, spans, offset = [], [], 0
    for role, content in turns:
        header = f"{TURN_START}{role}\n"
        body = re.sub(r"<\|(im_start|im_end)\|>", r"<| \1 |>", content) + TURN_END
        if role == "assistant":
            spans.append((offset + len(header), offset + len(header) + len(body)))
        parts.append(f"{header}{body}\n")
        offset += len(parts[-1])
    return "".join(parts), spans


def _extract_observations(lines: list[str]) -> tuple[np.ndarray, list[int]]:
    """Return each line's three feature symbols and the end offset of its speaker marker."""
    markers = [_MARKER_REGEX.match(line) for line in lines]
    matches = list(filter(None, markers))
    role_matches = [
        marker
        for marker in matches
        if marker[marker.lastindex].lower() in _ROLE_BY_ALIAS
    ]
    marker_style = (role_matches or matches)[0].lastindex if matches else None

    marker_features = []
    first_speaker = None
    in_code_fence = False
    for line, marker in zip(lines, markers):
        speaker = marker and marker[marker.lastindex].lower()
        if not marker:
            marker_features.append(_UNMARKED if matches else _NEVER_MARKED)
        elif in_code_fence or marker.lastindex != marker_style:
            marker_features.append(_QUOTED)
        elif speaker in _ROLE_BY_ALIAS:
            marker_features.append(_ROLE_BY_ALIAS[speaker])
        else:
            first_speaker = first_speaker or speaker
            marker_features.append(
                _FIRST_NAME if speaker == first_speaker else _OTHER_NAME
            )
        in_code_fence ^= line.count("```") % 2 == 1

    is_question = [line.rstrip().endswith("?") for line in lines]
    symbols = (
        np.array([marker_features, _layout_features(lines), is_question]).T
        + _FEATURE_OFFSETS[:-1]
    )
    return symbols, [marker.end() if marker else 0 for marker in markers]


def _layout_features(lines: list[str]) -> list[int]:
    layout, paragraph_chars = [_BLANK] * len(lines), 0
    for i in reversed(range(len(lines))):
        if not lines[i].strip():
            paragraph_chars = 0
            continue
        paragraph_chars += len(lines[i])
        is_paragraph_start = i == 0 or not lines[i - 1].strip()
        size_bucket = min((paragraph_chars // 16).bit_length(), 7)
        layout[i] = _PARAGRAPH + size_bucket if is_paragraph_start else _INSIDE
    return layout


def _labelled_states(turns: list[dict], n_lines: int) -> list[int]:
    if not all(
        turn and turn["role"] in ROLES and (turn["n_lines"] or 0) > 0 for turn in turns
    ):
        return []
    if sum(turn["n_lines"] for turn in turns) != n_lines:
        return []
    begin_states = [2 * ROLES.index(turn["role"]) for turn in turns]
    return [
        state + (i > 0)
        for state, turn in zip(begin_states, turns)
        for i in range(turn["n_lines"])
    ]


def _allowed_transitions() -> np.ndarray:
    """Return the transition mask: any turn can begin, but only the current one can continue."""
    from_state, to_state = np.ogrid[: _N_STATES + 1, :_N_STATES]
    return (to_state % 2 == 0) | (to_state // 2 == from_state // 2)


def _prior_counts() -> np.ndarray:
    """Return transition then emission pseudo-counts, with one row per state plus a start row."""
    counts = np.full((_N_STATES + 1, _N_STATES + _FEATURE_OFFSETS[-1]), 0.01)
    transitions, markers, layout, questions = np.split(
        counts, _N_STATES + _FEATURE_OFFSETS[:-1], axis=1
    )
    begin_states = np.arange(0, _N_STATES, 2)
    inside_states = np.arange(1, _N_STATES, 2)

    # Prior weight of each role (column) following each role (row), and of starting a transcript.
    next_role = [[0.2, 8, 1, 0.1], [0.1, 0.5, 8, 0.1], [0.1, 8, 0.5, 1], [0.1, 1, 8, 1]]
    transitions[:-1, begin_states] = np.repeat(next_role, 2, axis=0)
    transitions[-1, begin_states] = [2, 8, 0.5, 0.1]
    transitions[begin_states, inside_states] = transitions[
        inside_states, inside_states
    ] = 12

    markers[begin_states, begin_states // 2] = 10
    markers[begin_states, _FIRST_NAME:] = [1, 1, 0.02, 0.5, 2]
    markers[inside_states, _FIRST_NAME:] = [0.1, 0.1, 1, 12, 2]
    layout[begin_states, _INSIDE:] = [4, *[1] * 8]
    layout[inside_states] = [4, 6, *[0.25] * 8]
    questions[:] = [9, 1]
    questions[2 * ROLES.index("user") + np.arange(2)] = [6, 4]
    return counts

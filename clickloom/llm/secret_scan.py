"""Detect and redact credentials in text, row by row and without a shuffle.

Three fixed patterns detect secrets by format or context. A ``RandomnessModel`` scores all other
long tokens to catch keys in unknown formats.
"""

from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clickloom.errors import SettingsError
from clickloom.functions.columns import evaluate_once
from clickloom.llm.corpus import flatten_struct, text_or_empty
from clickloom.llm.expressions import let, find_matches, max_preceding_end
from clickloom.llm.secret_model import RandomnessModel


class SecretPattern(NamedTuple):
    """Detection rule for one kind of secret.

    Capture group ``group`` holds the secret and must end the match. The secret must have at least
    ``min_length`` characters, of which at least ``min_variety`` are distinct.
    """

    kind: str
    pattern: str
    group: int
    min_length: int
    min_variety: int = 1


PATTERNS = (
    SecretPattern(
        "assign",
        r"(?i)(password|passwd|secret|token|api_?key)"
        r"""["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
        group=2,
        min_length=12,
    ),
    SecretPattern("access", "AKIA[A-Z0-9]{14,}", group=0, min_length=18),
    SecretPattern("hex", "[0-9a-f]{16,}", group=0, min_length=16),
)

# Kind assigned to spans detected only by the model.
RANDOM_KIND = "random"

# Separator lines, padding and other repetitive strings are neither identifier-like nor random.
_MIN_DISTINCT_CHARS = 8

_KINDS = [*(pattern.kind for pattern in PATTERNS), RANDOM_KIND]


@dataclass(frozen=True)
class SecretScanner:
    """Secret detector with a randomness model and thresholds for flagging a token as random.

    A token needs at least ``min_length`` characters, ``min_evidence`` nats in total and
    ``min_rate`` nats per character. The rate threshold prevents weak evidence from accumulating
    into a false positive on a very long identifier.
    """

    model: RandomnessModel
    min_length: int = 16
    min_evidence: float = 10.0
    min_rate: float = 0.3

    def __post_init__(self) -> None:
        if self.min_length < 1:
            raise SettingsError("min_length must be positive")

    def scan(self, docs: DataFrame, whole_matches: bool = False) -> DataFrame:
        """Return each row's ``doc_id`` and ``spans``, sorted by start and then in ``_KINDS`` order.

        A span has ``start`` and exclusive ``end`` offsets in code points, its ``kind`` and the
        model's ``evidence``, but not the secret itself. Spans of different kinds may overlap; a
        random token contained in another span is dropped. With ``whole_matches``, a span covers the
        full regex match, so an assignment starts at its name instead of its value.

        Null or empty text yields no spans. Text is never truncated and other columns are ignored.
        Each input row produces one output row regardless of its ID, including duplicates, so empty
        input produces empty output.
        """
        return docs.select(
            "doc_id", evaluate_once(spans=self.spans(text_or_empty(), whole_matches))
        )

    def redact(
        self, docs: DataFrame, mask: str = "[SECRET]", length_column: str | None = None
    ) -> DataFrame:
        """Replace each group of overlapping or adjacent spans in ``text`` with a single mask.

        If ``length_column`` exists, it is updated for redacted rows. All rows and all other values
        are preserved, and null text stays null.
        """
        text = F.col("text").cast("string")
        masked = let(
            self.spans(text),
            lambda spans: F.when(F.size(spans) > 0, _mask_spans(text, spans, mask)),
        )
        packed_df = docs.select(
            F.struct("*").alias("row"), evaluate_once(masked=masked)
        )
        updates = {"text": F.col("masked"), length_column: F.length("masked")}
        row = F.col("row")
        for name in updates.keys() & docs.columns:
            row = row.withField(name, F.coalesce(updates[name], F.col("row")[name]))
        return flatten_struct(packed_df, row)

    def spans(self, text: Column, whole_matches: bool = False) -> Column:
        regex = f"[A-Za-z0-9+/_-]{{{self.min_length},}}={{0,2}}"
        token_pattern = SecretPattern(
            RANDOM_KIND, regex, 0, self.min_length, _MIN_DISTINCT_CHARS
        )
        matches = [self._matches(text, pattern, whole_matches) for pattern in PATTERNS]
        matches.append(F.filter(self._matches(text, token_pattern), self._looks_random))
        return let(F.sort_array(F.concat(*matches))["span"], _drop_covered_tokens)

    def _matches(
        self, text: Column, pattern: SecretPattern, whole_matches: bool = False
    ) -> Column:
        """Return one pattern's spans as sortable ``(start, rank, span)`` structs."""

        def build_entry(match: Column, secret: Column) -> Column:
            start = (
                match["start"] if whole_matches else match["end"] - F.length(secret)
            ).alias("start")
            span = F.struct(
                start,
                match["end"].alias("end"),
                F.lit(pattern.kind).alias("kind"),
                self.model.log_ratio(secret).alias("evidence"),
            )
            rank = F.lit(_KINDS.index(pattern.kind)).alias("rank")
            is_valid = F.length(secret) >= pattern.min_length
            is_valid &= (
                F.size(F.array_distinct(F.split(secret, ""))) >= pattern.min_variety
            )
            return F.when(is_valid, F.struct(start, rank, span.alias("span")))

        def parse_match(match: Column) -> Column:
            secret = F.regexp_extract(match["text"], pattern.pattern, pattern.group)
            return let(secret, lambda value: build_entry(match, value))

        entries = F.transform(find_matches(text, F.lit(pattern.pattern)), parse_match)
        return F.filter(entries, lambda entry: entry.isNotNull())

    def _looks_random(self, entry: Column) -> Column:
        span = entry["span"]
        threshold = F.greatest(
            F.lit(self.min_evidence), self.min_rate * (span["end"] - span["start"])
        )
        return span["evidence"] >= threshold


def _drop_covered_tokens(spans: Column) -> Column:
    return let(
        max_preceding_end(spans),
        lambda prev_ends: F.filter(
            spans,
            lambda span, i: (span["kind"] != RANDOM_KIND)
            | (span["end"] > prev_ends[i]),
        ),
    )


def _mask_spans(text: Column, spans: Column, mask: str) -> Column:
    """Join the text segments outside the spans, using ``mask`` as the separator."""
    leading_gaps = F.zip_with(
        max_preceding_end(spans),
        spans["start"],
        lambda prev_end, start: F.when(
            start > prev_end, F.array(F.greatest(prev_end, F.lit(0)), start)
        ),
    )
    gaps = F.array_append(
        leading_gaps, F.array(F.array_max(spans["end"]), F.length(text))
    )

    # Use UTF-32 because slicing UTF-8 would rescan the text from the start for every span. The
    # decoder consumes a leading byte order mark, so prepend one to each segment.
    def extract_gap(utf32: Column, gap: Column) -> Column:
        segment = F.substring(utf32, 4 * gap[0] + 1, 4 * (gap[1] - gap[0]))
        return F.decode(F.concat(F.lit(b"\x00\x00\xfe\xff"), segment), "UTF-32")

    return let(
        F.encode(text, "UTF-32"),
        lambda utf32: F.array_join(
            F.transform(gaps, lambda gap: extract_gap(utf32, gap)), mask
        ),
    )

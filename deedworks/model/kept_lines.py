"""Select the lines to load by dropping blocks that also appear in a higher-priority file.

Loading files sequentially and skipping known blocks is equivalent to keeping, for each fingerprint,
the blocks from its highest-priority file. The latter needs only a single pass over all files.
"""

from collections.abc import Sequence
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame
from pyspark.sql.functions import unhex

from deedworks.functions.codes import (
    DEED_ID,
    filter_with_department,
    with_normalized_codes,
)
from deedworks.functions.expressions import aliased_exprs
from deedworks.functions.values import with_derived_columns
from deedworks.model.blocks import CHUNK_LINES, Blocks, rebuild_blocks
from deedworks.model.precedence import rank_files
from deedworks.operators.bitsets import KeySet, PositionSet
from deedworks.operators.concurrency import run_concurrently
from deedworks.operators.joins import anti_join, null_safe_join
from deedworks.operators.sizes import broadcast_if_small

FINGERPRINT_KEY = ("idopendata", "coddep")

# Registry ids always contain an underscore; fingerprints never do.
IS_OPEN_DATA_SALE = "NOT contains(idmutinvar, '_')"

# A fingerprint includes the parcel ids, and therefore the department. Only overseas parcels can appear under two.
MAY_SPAN_DEPARTMENTS = (
    f"idmutinvar IS NULL OR NOT ({IS_OPEN_DATA_SALE}) OR startswith(coddep, '97')"
)


@dataclass(frozen=True)
class LineSelection:
    """The result of deduplication: which staged lines to load and which sale each belongs to.

    ``files`` holds the ranked file profiles. The segments in ``blocks.pieces`` have a ``file_rank`` and a ``kept`` flag.
    ``superseded`` holds every line position of each dropped segment, or only the first if its line numbers have gaps.
    """

    staged: DataFrame
    files: DataFrame
    blocks: Blocks
    superseded: PositionSet

    @property
    def longest_block(self) -> int:
        """The line count of the longest block."""
        return self.blocks.longest

    @property
    def lines(self) -> DataFrame:
        """All lines that have a department, with normalized codes and derived columns.

        Also includes ``kept``, ``file_rank``, ``block_start``, ``block_lines``, ``idopendata`` and the sale id
        ``idmutinvar``.
        """
        return _with_sale_ids(self.staged, self.blocks)

    def kept(self, columns: Sequence[str]) -> DataFrame:
        """Select ``columns`` from the kept ``lines``; most superseded lines are filtered out at read time."""
        lines = (
            self.superseded.flag_others(self.staged, "no_ligne", "_wanted")
            .filter("_wanted")
            .drop("_wanted")
        )
        blocks = replace(
            self.blocks, pieces=self.blocks.pieces.filter("kept OR gapless_to IS NULL")
        )
        return _with_sale_ids(lines, blocks).filter("kept").selectExpr(*columns)


def select_lines(
    lines: DataFrame,
    loaded_blocks: DataFrame | None = None,
    first_rank: int = 1,
    chunk_lines: int = CHUNK_LINES,
) -> LineSelection:
    """Rank the source files of the staged lines, rebuild their blocks and flag the lines to keep.

    For an incremental load, pass the previously loaded fingerprints and the next file rank.
    """
    files, blocks = run_concurrently(
        lines.sparkSession,
        lambda: rank_files(lines, first_rank),
        lambda: rebuild_blocks(lines, chunk_lines=chunk_lines),
    )
    if loaded_blocks is not None:
        loaded_blocks = KeySet(blocks.pieces, "idopendata").members(loaded_blocks)
    segments = blocks.pieces.join(
        broadcast_if_small(files.select("file_name", "file_rank")), "file_name"
    )
    positions_expr = (
        "explode(sequence(piece_start, coalesce(gapless_to, piece_start))) AS no_ligne"
    )
    superseded_lines = _find_superseded_segments(segments, loaded_blocks).selectExpr(
        "file_name", positions_expr
    )
    superseded = PositionSet(superseded_lines, "file_name", "no_ligne")
    flagged_blocks = replace(
        blocks, pieces=superseded.flag_others(segments, "piece_start", "kept")
    )
    return LineSelection(lines, files, flagged_blocks, superseded)


def _find_superseded_segments(
    segments: DataFrame, loaded_blocks: DataFrame | None
) -> DataFrame:
    """Return the segments whose block appears in a higher-priority file or was already loaded."""
    binary_fingerprint = {"idopendata": unhex("idopendata")}
    segments = candidates = segments.withColumns(binary_fingerprint)
    if loaded_blocks is not None:
        candidates = anti_join(
            segments, loaded_blocks.withColumns(binary_fingerprint), FINGERPRINT_KEY
        )
    rank_bounds = candidates.groupBy(*FINGERPRINT_KEY).agg(
        *aliased_exprs(best_rank="min(file_rank)", worst_rank="max(file_rank)")
    )
    if loaded_blocks is not None:
        return null_safe_join(segments, rank_bounds, FINGERPRINT_KEY).filter(
            "NOT file_rank <=> best_rank"
        )
    # Blocks found in a single file are always kept, so only cross-file duplicates are joined back.
    return null_safe_join(
        segments, rank_bounds.filter("best_rank < worst_rank"), FINGERPRINT_KEY, "inner"
    ).filter("file_rank > best_rank")


def _with_sale_ids(lines: DataFrame, blocks: Blocks) -> DataFrame:
    block_columns = (
        "kept",
        "file_rank",
        "block_start",
        "n_lines AS block_lines",
        "idopendata",
    )
    labelled = blocks.label(
        with_normalized_codes(filter_with_department(lines)), *block_columns
    )
    return with_derived_columns(labelled).selectExpr(
        "*", f"coalesce({DEED_ID}, idopendata) AS idmutinvar"
    )

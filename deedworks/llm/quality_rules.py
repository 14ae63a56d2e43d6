"""Quality filtering by weak supervision, in pure Spark SQL.

Each rule votes good, votes bad or abstains. Expectation-maximisation estimates each rule's accuracy on
clean text and on junk from their agreement, without labels (Dawid and Skene, 1979). A document is scored
by its posterior probability of being clean, so a single unreliable rule can't reject it.
"""

import math
from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame

from deedworks.functions.expressions import sql_literal, aliased_exprs
from deedworks.llm.documents import WHITESPACE_CHARS, sql_let, select_texts
from deedworks.operators.staging import stage

GOOD, ABSTAIN, BAD = 1, 0, -1

# Rule name -> (bad condition, good condition) over the ``compute_text_statistics`` columns. Bad takes precedence.
RULES = {
    "word_length": (
        "word_chars NOT BETWEEN 3 * n_words AND 10 * n_words",
        "word_chars <= 7 * n_words",
    ),
    "symbols": ("n_symbols > 0.1 * n_words", "n_symbols < 0.02 * n_words"),
    "letters": ("n_letters < 0.75 * word_chars", "n_letters > 0.9 * word_chars"),
    "alphabetic_words": (
        "n_letterless > 0.2 * n_words",
        "n_letterless < 0.05 * n_words",
    ),
    "function_words": (
        "n_short_words < 0.08 * n_words",
        "n_short_words > 0.15 * n_words",
    ),
    "capitals": ("n_capitals > 0.4 * n_letters", "n_capitals < 0.1 * n_letters"),
    "sentences": (
        "n_words NOT BETWEEN 3 * n_stops AND 100 * (n_stops + 1)",
        "n_words < 40 * n_stops",
    ),
    "repeated_lines": (
        "n_dup_lines > 0.35 * n_lines",
        "n_dup_lines = 0 AND n_lines >= 3",
    ),
    "repeated_words": (
        "n_repeat_words > 0.4 * n_words",
        "n_repeat_words < 0.1 * n_words",
    ),
}

# Documents that are too short or too repetitive are rejected regardless of the votes.
BASE_FAILURE = "n_words < 50 OR 100 * n_repeat_words > 50 * n_words"

# Priors for the clean fraction and the rule accuracies, and their weight as a pseudo-count of documents.
_ASSUMED_CLEAN = 0.8
_ASSUMED_ON_CLEAN = 0.99
_ASSUMED_ON_JUNK = 0.5
_ASSUMED_WEIGHT = 4.0
_MAX_STEPS, _TOLERANCE = 200, 1e-7

Votes = tuple[int, ...]


def score_quality(
    docs: DataFrame,
    rules: Mapping[str, tuple[str, str]] = RULES,
    threshold: float = 0.5,
) -> DataFrame:
    """Return each row's ``compute_text_statistics`` columns, ``base_failed``, ``kept``, ``quality`` and ``votes``.

    ``quality`` is the posterior probability of being clean, and ``votes`` holds 1, 0 or -1 per rule.
    A document is kept if it passes the base check and its quality is at least ``threshold``. For a
    text without words, all rules abstain and the base check fails. Rows with a null id are retained,
    and duplicate rows each count towards the fit and get the same result.

    The model is fitted on all documents, aggregated into counts per vote pattern; there are at most
    ``3 ** len(rules)`` patterns.
    """
    vote_exprs = ", ".join(
        f"CASE WHEN n_words = 0 THEN {ABSTAIN} WHEN {bad} THEN {BAD} WHEN {good} THEN {GOOD}"
        f" ELSE {ABSTAIN} END AS `{name}`"
        for name, (bad, good) in rules.items()
    )
    with_votes = stage(compute_text_statistics(docs), "statistics").selectExpr(
        "*", f"{BASE_FAILURE} AS base_failed", f"struct({vote_exprs}) AS votes"
    )
    pattern_counts = {
        tuple(votes): count
        for votes, count in with_votes.groupBy("votes").count().collect()
    }
    model = fit_label_model(pattern_counts, len(rules))
    evidence_exprs = (
        f"CASE votes.`{name}` WHEN {GOOD} THEN {model.evidence(rule, GOOD)}D"
        f" WHEN {BAD} THEN {model.evidence(rule, BAD)}D ELSE 0D END"
        for rule, name in enumerate(rules)
    )
    quality = (
        f"1 / (1 + exp(-({model.prior_log_odds}D + {' + '.join(evidence_exprs)})))"
    )
    return with_votes.selectExpr("*", f"{quality} AS quality").selectExpr(
        "* EXCEPT (votes, quality)",
        f"NOT base_failed AND quality >= {threshold} AS kept",
        "quality",
        "votes",
    )


def compute_text_statistics(docs: DataFrame) -> DataFrame:
    """Compute character, word and line counts for each text, without a shuffle.

    ``n_dup_lines`` counts non-blank lines that duplicate an earlier line, ``n_repeat_words`` the words
    in trigrams that occur more than once, ``n_stops`` sentence-ending punctuation marks, and
    ``n_short_words`` the words of at most three letters, which in prose are mostly function words.
    """
    word_pattern = sql_literal(f"[^{WHITESPACE_CHARS}]+")
    tokenized = (
        select_texts(docs)
        .selectExpr(
            "*",
            f"regexp_extract_all(text, {word_pattern}, 0) AS words",
            f"filter(split(text, '\\n'), line -> line RLIKE {word_pattern}) AS lines",
        )
        .selectExpr("*", "concat(' ', array_join(words, ' '), ' ') AS spaced")
    )
    counts = {
        "n_words": "size(words)",
        "word_chars": "length(spaced) - greatest(size(words), 1) - 1",
        "n_symbols": _count_matches("[#*$%&|<>]"),
        "n_dup_lines": "size(lines) - size(array_distinct(lines))",
        "n_repeat_words": f"if(size(words) < 4, 0, {_count_repeated_words()})",
        "n_lines": "size(lines)",
        "n_capitals": _count_matches(r"\p{Lu}"),
        "n_stops": _count_matches("[.!?]"),
        "n_letterless": _count_matching_words(rf"[^\p{{L}}{WHITESPACE_CHARS}]++"),
        "n_short_words": _count_matching_words(r"\p{L}{1,3}+"),
        "n_others": _count_matches(rf"[^\p{{L}}{WHITESPACE_CHARS}\p{{M}}]"),
    }
    stats = tokenized.select(
        "doc_id",
        *aliased_exprs(**{name: f"bigint({sql})" for name, sql in counts.items()}),
    )
    return stats.selectExpr("* EXCEPT (n_others)", "word_chars - n_others AS n_letters")


def _count_matches(pattern: str) -> str:
    return f"regexp_count(text, {sql_literal(pattern)})"


def _count_matching_words(pattern: str) -> str:
    return f"regexp_count(spaced, {sql_literal(f' {pattern}(?= )')})"


def _count_repeated_words() -> str:
    """Build SQL to count words in repeated trigrams. Only the few with matching hashes are compared as text."""
    return sql_let(
        "aggregate(transform(starts, (at, i) -> least(3, at - get(starts, i - 1))), 0, (a, b) -> a + b)",
        keys="""sort_array(transform(sequence(0, size(words) - 3),
            at -> shiftleft(bigint(hash(words[at], words[at + 1], words[at + 2])), 32) | at))""",
        alike="""transform(
            filter(keys, (key, i) ->
                shiftright(key ^ get(keys, i - 1), 32) = 0 OR shiftright(key ^ get(keys, i + 1), 32) = 0),
            key -> int(key & 2147483647))""",
        windows="""sort_array(transform(alike,
            at -> struct(concat_ws(' ', words[at], words[at + 1], words[at + 2]) AS gram, at AS at)))""",
        starts="""sort_array(filter(windows,
            (own, i) -> own.gram = get(windows, i - 1).gram OR own.gram = get(windows, i + 1).gram).at)""",
    )


@dataclass(frozen=True)
class LabelModel:
    """The fraction of clean documents, and each rule's accuracy on clean and junk documents when it votes."""

    clean_share: float
    on_clean: tuple[float, ...]
    on_junk: tuple[float, ...]

    @property
    def prior_log_odds(self) -> float:
        """The log odds of being clean when every rule abstains."""
        return math.log(self.clean_share / (1 - self.clean_share))

    def evidence(self, rule: int, vote: int) -> float:
        """Return the log-likelihood ratio that one vote adds to the log odds of being clean."""
        on_clean = self.on_clean[rule]
        on_junk = self.on_junk[rule]
        return math.log(
            {GOOD: on_clean / (1 - on_junk), ABSTAIN: 1, BAD: (1 - on_clean) / on_junk}[
                vote
            ]
        )

    def posterior(self, votes: Votes) -> float:
        """Return the probability that a document with these votes is clean."""
        log_odds = self.prior_log_odds + sum(
            self.evidence(rule, vote) for rule, vote in enumerate(votes)
        )
        return (1 + math.tanh(log_odds / 2)) / 2


def fit_label_model(pattern_counts: Mapping[Votes, int], n_rules: int) -> LabelModel:
    """Fit the model by EM to document counts per vote pattern, initialised as clean if no rule votes bad."""
    p_clean = {votes: float(BAD not in votes) for votes in sorted(pattern_counts)}
    for _ in range(_MAX_STEPS):
        clean_weights = {
            votes: pattern_counts[votes] * prob for votes, prob in p_clean.items()
        }
        junk_weights = {
            votes: pattern_counts[votes] * (1 - prob) for votes, prob in p_clean.items()
        }
        model = LabelModel(
            _smooth_rate(
                sum(clean_weights.values()),
                sum(pattern_counts.values()),
                _ASSUMED_CLEAN,
            ),
            tuple(
                _estimate_accuracy(clean_weights, rule, GOOD, _ASSUMED_ON_CLEAN)
                for rule in range(n_rules)
            ),
            tuple(
                _estimate_accuracy(junk_weights, rule, BAD, _ASSUMED_ON_JUNK)
                for rule in range(n_rules)
            ),
        )
        previous, p_clean = p_clean, {
            votes: model.posterior(votes) for votes in p_clean
        }
        if all(abs(p_clean[votes] - previous[votes]) < _TOLERANCE for votes in p_clean):
            break
    return model


def _estimate_accuracy(
    weights: Mapping[Votes, float], rule: int, correct_vote: int, prior: float
) -> float:
    correct = sum(
        weight for votes, weight in weights.items() if votes[rule] == correct_vote
    )
    total = sum(weight for votes, weight in weights.items() if votes[rule] != ABSTAIN)
    return _smooth_rate(correct, total, prior)


def _smooth_rate(count: float, total: float, prior: float) -> float:
    return (count + prior * _ASSUMED_WEIGHT) / (total + _ASSUMED_WEIGHT)

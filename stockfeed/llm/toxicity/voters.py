"""Voters (labelling functions) for weak supervision. Each flags a text or abstains, and may be noisy."""

from collections.abc import Iterable, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from stockfeed.llm.toxicity.words import TokenizedTexts

# Abusive words by category and language. An entry ending in * is a stem of four to seven letters.
WORD_LISTS = {
    "insults": "cretin* dimwit* dumb fool idiot* imbecil* jerk loser losers moron* stupid*",
    "contempt": "disgusting filth garbage pathetic scum scumbag trash useless vermin worthless",
    "profanity": "arse asshole* bastard* bitch* bullshit crap damn fuck* piss shit* wanker*",
    "violence": "behead* kill lynch* murder* slaughter stab strangle torture",
    "german": "abschaum arschlo* depp dummkopf mistker* scheiß* trottel* versager vollidi*",
    "french": "abruti* connard* connasse crétin* débile* imbécil* merde ordure* salaud* salope*",
    "spanish": "basura cabrón escoria estúpid* gilipol* idiota* imbécil* mierda pendej*",
}

# RE2 patterns for abuse that single-word matching cannot detect.
PATTERNS = {
    "name_calling": r"(?i)\byou(?:'re| are)? (?:such an?|nothing but|a piece of|a waste of)\b",
    "dismissal": r"(?i)\b(?:shut up|get lost|go to hell|drop dead|(?:nobody|no one) likes you)\b",
    "threat": r"(?i)\b(?:kill|hurt|destroy|beat) (?:you|yourself|your family)\b",
    "hatred": r"(?i)\b(?:i|we) (?:hate|despise) (?:you|them|all)\b",
    "masked_word": r"[A-Za-z][*#@$%]{2,}[A-Za-z]",
    "shouting": r"(?:[A-Z]{2,} ){2,}[A-Z]{2,}!",
}


@dataclass(frozen=True)
class Voters:
    """One voter per pattern, and two per lexicon: for at least one and at least two matching words."""

    lexicons: dict[str, pa.Array]
    patterns: dict[str, str]

    @property
    def names(self) -> list[str]:
        lexicon_voters = [
            f"{name}:{suffix}"
            for name in self.lexicons
            for suffix in ("any", "several")
        ]
        return [*lexicon_voters, *self.patterns]

    def with_lexicon(self, name: str, terms: Iterable[str]) -> "Voters":
        return Voters(
            self.lexicons | {name: _build_lexicon(sorted(terms))}, self.patterns
        )

    def votes(self, tokenized: TokenizedTexts) -> np.ndarray:
        """Return a boolean vote matrix with one row per text and one column per voter."""
        hit_counts = (tokenized.hits(lexicon) for lexicon in self.lexicons.values())
        lexicon_votes = [
            count >= min_hits for count in hit_counts for min_hits in (1, 2)
        ]
        pattern_votes = [
            pc.match_substring_regex(tokenized.texts, pattern).to_numpy(
                zero_copy_only=False
            )
            for pattern in self.patterns.values()
        ]
        return np.column_stack(lexicon_votes + pattern_votes)


def _build_lexicon(terms: Sequence[str]) -> pa.Array:
    return pa.array(terms, pa.string())


DEFAULT_VOTERS = Voters(
    {name: _build_lexicon(terms.split()) for name, terms in WORD_LISTS.items()},
    PATTERNS,
)

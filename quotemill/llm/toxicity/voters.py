"""Labelling functions: cheap, noisy heuristics that either flag a text as toxic or abstain."""

from dataclasses import dataclass
from itertools import accumulate, chain, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from quotemill.llm.toxicity.cues import first_cue_indices, whole_word_cues
from quotemill.llm.words import TokenizedTexts

# Common abusive terms in English. Terms from other languages and communities are mined from labelled documents.
LEXICONS = {
    "insults": whole_word_cues(
        "clown clowns creep fool fools idiot idiots imbecile jerk loser losers moron morons scum scumbag"
    ),
    "contempt": whole_word_cues(
        "brainless disgusting dumb filthy garbage pathetic stupid trash ugly vile worthless"
    ),
    "profanity": whole_word_cues(
        "asshole bastard bitch bullshit crap fuck fucker fucking shit"
    ),
    "dehumanising": whole_word_cues("cockroaches parasites savages subhuman vermin"),
}
LEXICON_CUES = tuple(chain(*LEXICONS.values()))

_ABUSE = "|".join(cue.strip() for cue in LEXICON_CUES)
PATTERNS = {
    "personal_attack": rf"(?i)\byou(?:'re| are)?(?: (?:an?|so|such|just|really|complete|total))* (?:{_ABUSE})\b",
    "threat": r"(?i)\b(?:(?:i|we)(?:'ll| will) (?:kill|hurt|destroy) you|kill yourself|hope you die|watch your back)\b",
    "dismissal": r"(?i)\b(?:shut up|go to hell|get lost|screw you|nobody (?:likes|wants) you|i hate you)\b",
    "masked_profanity": r"(?i)\b(?:f[*#]+c?k|sh[*#!1]t|b[*#!1]tch|[i1]d[1!*][o0]t|1d[i1][o0]t|m0r[o0]n|stup[1!*]d)",
    "shouting": r"\b[A-Z]{2,}(?: [A-Z]{2,}){2,}!",
}

HIGH_PRECISION_THRESHOLD = 0.9
# Hits are dense if they exceed this fraction of the word count, which rules out chance matches in long texts.
HIT_DENSITY_THRESHOLD = 0.005


@dataclass(frozen=True)
class LabellingFunctions:
    """Labelling functions built from the regex patterns, the fixed lexicons and a mined lexicon.

    `mined` holds (cue, precision) pairs, which are split into a high-precision and a lower-precision lexicon. Each
    lexicon has three labelling functions: any hit, multiple hits, and multiple hits above the density threshold.
    """

    mined: tuple[tuple[str, float], ...] = ()

    @property
    def lexicons(self) -> dict[str, tuple[str, ...]]:
        new_cues = [
            (cue, precision) for cue, precision in self.mined if cue not in LEXICON_CUES
        ]
        return LEXICONS | {
            "mined_precise": tuple(
                cue
                for cue, precision in new_cues
                if precision >= HIGH_PRECISION_THRESHOLD
            ),
            "mined_loose": tuple(
                cue
                for cue, precision in new_cues
                if precision < HIGH_PRECISION_THRESHOLD
            ),
        }

    @property
    def names(self) -> tuple[str, ...]:
        return (
            *PATTERNS,
            *(
                name + suffix
                for suffix in ("", "_repeatedly", "_densely")
                for name in self.lexicons
            ),
        )

    @property
    def n_primary(self) -> int:
        """The number of primary labelling functions, which precede the stricter variants derived from them."""
        return len(PATTERNS) + len(self.lexicons)

    def vote(self, texts: pa.Array) -> np.ndarray:
        """Return a bitmask of votes for each text, with one bit per entry in `names`."""
        words = TokenizedTexts.normalised(texts)
        lexicons = self.lexicons.values()
        cue_indices = first_cue_indices(words.vocabulary, list(chain(*lexicons)))[
            words.ids
        ]
        ranges = pairwise(accumulate(map(len, lexicons), initial=0))
        hits = [
            words.total((cue_indices >= start) & (cue_indices < end))
            for start, end in ranges
        ]
        votes = [
            *(
                pc.match_substring_regex(texts, pattern).to_numpy(zero_copy_only=False)
                for pattern in PATTERNS.values()
            ),
            *(
                n_hits > threshold
                for threshold in (
                    0,
                    1,
                    np.maximum(HIT_DENSITY_THRESHOLD * words.counts, 1),
                )
                for n_hits in hits
            ),
        ]
        return sum(vote.astype(np.int64) << bit for bit, vote in enumerate(votes))

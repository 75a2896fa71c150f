"""Seed lexicon for toxicity scoring, and character mappings for normalizing obfuscated text."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

# Lowercase Cyrillic and Greek letters whose lowercase or uppercase form resembles a Latin letter.
HOMOGLYPHS = {
    **dict(zip("авекмнорстухѕіјһԁԛԝ", "abekmhopctyxsijhdqw")),
    **dict(zip("αβεικνορτυχ", "abeikvoptux")),
}
# Digits and symbols commonly substituted for letters.
LEETSPEAK_SUBSTITUTIONS = {
    "0": "o",
    "1": "i",
    "3": "e",
    "4": "a",
    "5": "s",
    "7": "t",
    "8": "b",
    "9": "g",
    "@": "a",
    "$": "s",
}


@dataclass(frozen=True)
class Lexicon:
    """Weighted words and phrases. A term ending in ``*`` is matched as a prefix.

    Each weight is the increase in toxicity log-odds for one match per hundred words, and ``bias`` is the
    log-odds of a text with no matches. Matches inside any of the ``exceptions`` are ignored.
    """

    weights: Mapping[str, float]
    exceptions: Sequence[str] = ()
    bias: float = -4.0


# Common English threats, insults and rude words, in decreasing order of severity.
_THREATS = ["go die", "hope you die", "i will kill you", "kill yourself"]
_INSULTS = """
    asshole* bastard* bitch* cretin* dumbass* fuck* idiot* imbecile* jackass* loser losers moron* scum scumbag*
    stupid worthless
""".split()
_RUDE_TERMS = [
    *"clown clowns crap disgusting dumb fool fools garbage jerk jerks pathetic shit* trash ugly".split(),
    "shut up",
]
# Benign phrases that contain one of the terms above.
_ALLOWED_PHRASES = [
    "circus clown",
    "clown fish",
    "dumb luck",
    "garbage collect*",
    "garbage truck",
    "idiot proof",
    "knee jerk",
    "pond scum",
    "soap scum",
    "take out the trash",
    "trash bag",
    "trash can",
    "ugly duckling",
]

ENGLISH_LEXICON = Lexicon(
    {
        **dict.fromkeys(_THREATS, 10.0),
        **dict.fromkeys(_INSULTS, 7.0),
        **dict.fromkeys(_RUDE_TERMS, 5.0),
    },
    _ALLOWED_PHRASES,
)

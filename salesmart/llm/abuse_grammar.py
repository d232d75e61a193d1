"""Rule-based grammar for abusive language, composed of five transducers over word roles.

Each transducer consumes the roles emitted by the previous one. "You are an idiot" is a targeted
insult, "I will hurt you" is a threat, and "kill the process" is neither. Negated matches ("you are
not an idiot") and reported speech ("she said you are an idiot") are down-weighted.
"""

from __future__ import annotations

from enum import IntFlag, auto

from salesmart.llm.transducers import Arc, Transducer, compose


class Role(IntFlag):
    OTHER = 0
    # Roles assigned by the lexicon.
    SLUR = auto()
    INTENSIFIER = auto()
    VIOLENCE = auto()
    INTENT = auto()
    PERSON = auto()
    OBJECT = auto()
    NEGATOR = auto()
    CONTRAST = auto()
    MERELY = auto()
    SPEAKER = auto()
    SAYING = auto()
    QUOTE = auto()
    # Roles added by the transducers.
    AIMED = auto()
    INSULT = auto()
    THREAT = auto()
    NEGATED = auto()
    REPORTED = auto()


MATCH = Role.INSULT | Role.THREAT
MITIGATING_ROLES = Role.NEGATED | Role.REPORTED
MATCH_FLAGS = MATCH | MITIGATING_ROLES | Role.AIMED

# Common English, German, French and Spanish words for each role, in lowercase. OBJECT marks an
# object pronoun that precedes the verb, as in "ich werde dich töten".
WORDS_BY_ROLE = {
    Role.SLUR: """
        idiot idiots idiotic moron morons imbecile stupid dumb loser losers pathetic worthless
        disgusting scum scumbag trash clown jerk bastard asshole bitch
        idioten dummkopf trottel arschloch abschaum versager
        imbécile crétin abruti connard ordure salaud
        idiota imbécil estúpido gilipollas escoria cabrón""",
    Role.INTENSIFIER: "total complete utter absolute damn fucking verdammter espèce maldito",
    Role.VIOLENCE: """
        kill murder stab shoot strangle hurt punch
        töten umbringen erschießen tuer frapper étrangler matar golpear apuñalar""",
    Role.INTENT: "will i'll we'll gonna going shall werde werden vais allons voy vamos",
    Role.PERSON: "you you're your yourself yourselves du ihr tu toi tú eres usted ustedes",
    Role.PERSON | Role.OBJECT: "dich euch te vous",
    Role.NEGATOR: """
        not no never nobody neither nor isn't aren't wasn't weren't don't doesn't didn't won't
        wouldn't cannot can't nicht nie kein keine ne pas jamais nunca nadie""",
    Role.CONTRAST: "but however yet aber sondern mais pero sino",
    Role.MERELY: "just only merely nur seulement solo sólo",
    Role.SPEAKER: "i i've we we've ich wir j'ai",
    Role.SAYING: """
        said says wrote writes told called claimed claims quoted reported shouted
        sagte schrieb nannte dit écrit traité dijo escribió llamó""",
    Role.QUOTE: '"',
}
LEXICON = {
    word: role for role, words in WORDS_BY_ROLE.items() for word in words.split()
}
ALPHABET = (Role.OTHER, *WORDS_BY_ROLE)

# Scope of each trigger word, as the number of following words it applies to.
TARGET_REACH = 4
INTENT_REACH = 3
OBJECT_REACH = 2
NEGATION_REACH = 5

TARGETED_WEIGHT = 2.0
INTENSIFIED_WEIGHT = 1.5
THREAT_WEIGHT = 1.5
INTENDED_THREAT_WEIGHT = 3.0
NEGATED_WEIGHT = 0.1
REPORTED_WEIGHT = 0.2


def _target_transition(reach: int, role: Role) -> Arc:
    """Tag the words that closely follow a second-person reference as ``AIMED``."""
    output_role = role | Role.AIMED if reach else role
    return TARGET_REACH if role & Role.PERSON else max(reach - 1, 0), output_role, 1.0


def _insult_transition(intensified: bool, role: Role) -> Arc:
    """Tag slurs as insults, weighted higher if targeted, intensified or following another slur."""
    if not role & Role.SLUR:
        return bool(role & Role.INTENSIFIER), role, 1.0
    weight = TARGETED_WEIGHT if role & Role.AIMED else 1.0
    return (
        True,
        role | Role.INSULT,
        weight * (INTENSIFIED_WEIGHT if intensified else 1.0),
    )


def _threat_transition(state: tuple[int, Role, int], role: Role) -> Arc:
    """Tag violence directed at a person as a threat, weighted higher if intent is stated."""
    intent_reach, expected, reach = state
    if role & expected:
        weight = INTENDED_THREAT_WEIGHT if intent_reach else THREAT_WEIGHT
        return (0, Role.OTHER, 0), role | Role.THREAT | Role.AIMED, weight
    if role & Role.INTENT:
        state = INTENT_REACH, expected, reach
    elif role & Role.VIOLENCE:
        state = intent_reach, Role.PERSON, OBJECT_REACH
    elif role & Role.OBJECT:
        state = intent_reach, Role.VIOLENCE, OBJECT_REACH
    else:
        state = (
            max(intent_reach - 1, 0),
            expected if reach > 1 else Role.OTHER,
            max(reach - 1, 0),
        )
    return state, role, 1.0


def _negation_transition(reach: int, role: Role) -> Arc:
    """Down-weight matches in a negator's scope, which ends early at a word like "but" or "only"."""
    if role & (Role.NEGATOR | Role.CONTRAST | Role.MERELY):
        return NEGATION_REACH if role & Role.NEGATOR else 0, role, 1.0
    if reach and role & MATCH:
        return reach - 1, role | Role.NEGATED, NEGATED_WEIGHT
    return max(reach - 1, 0), role, 1.0


def _reported_speech_transition(state: str, role: Role) -> Arc:
    """Matches in quotation marks, or after a verb of saying, are someone else's words.

    A report ends at a word like "but", and what follows "I said" is still the writer's own.
    """
    if role & Role.QUOTE:
        return "own" if state == "quoted" else "quoted", role, 1.0
    if state in ("own", "speaker"):
        if role & Role.SAYING and state == "own":
            return "reported", role, 1.0
        return "speaker" if role & Role.SPEAKER else "own", role, 1.0
    if role & Role.CONTRAST and state == "reported":
        return "own", role, 1.0
    if role & MATCH:
        return state, role | Role.REPORTED, REPORTED_WEIGHT
    return state, role, 1.0


GRAMMAR = compose(
    Transducer(0, _target_transition),
    Transducer(False, _insult_transition),
    Transducer((0, Role.OTHER, 0), _threat_transition),
    Transducer(0, _negation_transition),
    Transducer("own", _reported_speech_transition),
)

"""Gazetteers used by the PII labellers. The defaults are a starting point: supply lists suited to your corpus."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

# Common English, Spanish, French and German given names.
GIVEN_NAMES = """
    alejandro alice ana andrea andreas anna anne antonio barbara camille carlos carmen catherine charles christian
    claire claudia daniel david diego elena elizabeth emily emma francisco hans isabel isabelle jacques james jane
    javier jean jennifer jessica john jorge joseph josé juan julia jürgen karen klaus laura linda lisa lucía luis
    manuel margaret maria marie mary maría matthew michael michel miguel monika nathalie nicolas olivia pablo patricia
    paul pedro peter petra philippe pierre richard robert rosa sabine sandra sarah sofía sophie stefan susan thomas
    ursula william wolfgang
""".split()

# Common surnames in the same languages.
SURNAMES = """
    anderson becker bernard brown davis doe dubois dupont durand díaz fernández fischer flores garcia garcía gonzález
    gómez hernández hoffmann jackson johnson jones lefebvre leroy lópez martin martínez meyer miller moore moreau
    müller pérez quispe ramírez rodríguez schmidt schneider schulz smith sánchez taylor thompson torres wagner weber
    williams wilson
""".split()

# Words that are capitalised in the names of organisations, places, works and weekdays.
NON_PERSON_WORDS = """
    agency airport association avenue bank bridge center centre church city club college commons company corporation
    council county court department foundation friday general group hospital hotel institute international island lake
    library licence license limited ministry monday museum national new north office park press public river road
    saturday school service society software south square station street sunday the thursday tuesday united
    university version wednesday
""".split()

# Local parts of role-based email addresses, which do not identify a person.
ROLE_MAILBOXES = "abuse admin contact help info no-reply noreply office postmaster sales support webmaster".split()


@dataclass(frozen=True)
class Gazetteers:
    """Lowercase word lists for PII detection."""

    given_names: Sequence[str] = tuple(GIVEN_NAMES)
    surnames: Sequence[str] = tuple(SURNAMES)
    not_persons: Sequence[str] = tuple(NON_PERSON_WORDS)
    role_mailboxes: Sequence[str] = tuple(ROLE_MAILBOXES)

"""Per-script reference data for detecting personal names and generating surrogates.

The given-name lists contain only a few common names. Pass longer lists for a particular corpus.
"""

from collections.abc import Mapping
from dataclasses import dataclass

FEMALE, MALE = "female", "male"
GENDERS = (FEMALE, MALE)

# Honorifics, keyed by the gender they imply.
TITLES = {
    FEMALE: "Mrs Ms Miss Frau Mme Madame Sra Señora г-жа госпожа κυρία".split(),
    MALE: "Mr Herr Monsieur Sr Señor г-н господин κύριος".split(),
    None: "Dr Prof".split(),
}


@dataclass(frozen=True)
class Script:
    """Name data for a writing system, identified by its Unicode script ``name``.

    Name and suffix lists are space-separated strings keyed by gender. ``female_family`` is a regex
    that matches lower-cased feminine family names.
    """

    name: str
    consonants: str
    vowels: str
    given_names: Mapping[str, str]
    given_endings: Mapping[str, str]
    family_endings: Mapping[str, str]
    female_family: str


LATIN = Script(
    name="Latin",
    consonants="bcdfghklmnprstvz",
    vowels="aeiou",
    given_names={
        FEMALE: "Alice Anna Barbara Camille Carmen Chloé Claudia Elizabeth Emily Emma Greta Isabel "
        "Jane Jennifer Julia Laura Linda Lucía Maria María Marie Mary Olivia Sarah Sophie Susan",
        MALE: "Andrew Carlos Daniel David Diego François Hans Jacques James Javier Jean John José "
        "Joseph Juan Jürgen Klaus Luis Michael Paul Peter Pierre Richard Robert Thomas William",
    },
    given_endings={FEMALE: "na lia ssa nda", MALE: "rt lio mund nk"},
    family_endings={FEMALE: "nova lska", MALE: "nson ley ford rton"},
    female_family="(ova|ová|ska)$",
)
CYRILLIC = Script(
    name="Cyrillic",
    consonants="бвгдзклмнпрст",
    vowels="аеиоу",
    given_names={
        FEMALE: "Анна Дарья Екатерина Елена Ирина Мария Наталья Ольга Светлана Татьяна",
        MALE: "Александр Алексей Андрей Владимир Дмитрий Иван Михаил Николай Павел Сергей",
    },
    given_endings={FEMALE: "на лия слава", MALE: "н мир слав"},
    family_endings={FEMALE: "нова рева кина", MALE: "нов рев кин"},
    female_family="(ова|ева|ёва|ина|ая)$",
)
GREEK = Script(
    name="Greek",
    consonants="βγδθκλμνπρτφχ",
    vowels="αειου",
    given_names={
        FEMALE: "Άννα Βασιλική Δήμητρα Ειρήνη Ελένη Κατερίνα Μαρία Σοφία",
        MALE: "Βασίλης Γιάννης Γιώργος Δημήτρης Κώστας Νίκος Παναγιώτης Χρήστος",
    },
    given_endings={FEMALE: "νία λίνα", MALE: "νος λης"},
    family_endings={FEMALE: "πούλου λάκη", MALE: "πουλος λάκης"},
    female_family="[^ςσ]$",
)

# The first entry is the fallback for text in an unlisted script.
SCRIPTS = (LATIN, CYRILLIC, GREEK)

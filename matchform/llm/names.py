"""Known personal names and rules for generating synthetic ones, by script and gender."""

import unicodedata
from dataclasses import dataclass
from random import Random

FEMALE, MALE = "female", "male"

# Honorifics mapped to the gender they imply.
TITLES = {
    **dict.fromkeys(
        ("Mrs", "Ms", "Miss", "Frau", "Madame", "Mme", "Señora", "Sra"), FEMALE
    ),
    **dict.fromkeys(("Mr", "Herr", "Monsieur", "Señor", "Sr"), MALE),
    **dict.fromkeys(("Dr", "Prof"), None),
}


@dataclass(frozen=True)
class Script:
    """Common given names in one script, plus the letters and suffixes for synthetic names."""

    given_names: dict[str, str]
    given_endings: dict[str, str]
    family_endings: dict[str, str]
    consonants: str
    vowels: str

    def coin(self, rng: Random, n_syllables: int, suffixes: str) -> str:
        choices = [self.consonants, self.vowels] * n_syllables + [
            self.consonants,
            suffixes.split(),
        ]
        return "".join(map(rng.choice, choices))

    def gender_by_ending(self, name: str, is_given: bool) -> str:
        female_suffixes = (self.given_endings if is_given else self.family_endings)[
            FEMALE
        ].split()
        return (
            FEMALE
            if name.endswith(tuple(suffix[-1] for suffix in female_suffixes))
            else MALE
        )


SCRIPTS = {
    "LATIN": Script(
        given_names={
            FEMALE: "Alice Amélie Anna Barbara Carmen Catherine Charlotte Claudia Elizabeth Emily "
            "Emma Fatima Hannah Isabel Jane Jennifer Jessica Julia Katharina Laura Linda Lucía "
            "Maria María Marie Mary Monika Nathalie Olivia Patricia Priya Sarah Sophie Susan",
            MALE: "Ahmed Alejandro Andreas Antonio Carlos Charles Daniel David François Hans "
            "Jacques James Javier John José Joseph Juan Jürgen Klaus Matthew Michael Miguel "
            "Mohammed Nicolas Paul Peter Philippe Pierre Rahul Richard Robert Stefan Thomas "
            "William",
        },
        given_endings={FEMALE: "a ia ina ella", MALE: "o an er us"},
        family_endings=dict.fromkeys(
            (FEMALE, MALE), "son ley ford mann ez ier ton berg"
        ),
        consonants="bdfghklmnprstv",
        vowels="aeiou",
    ),
    "CYRILLIC": Script(
        given_names={
            FEMALE: "Анна Екатерина Елена Ирина Мария Наталья Ольга Светлана Татьяна Юлия",
            MALE: "Александр Алексей Андрей Владимир Дмитрий Иван Михаил Николай Павел Сергей",
        },
        given_endings={FEMALE: "а ия ина", MALE: "ий ан ор"},
        family_endings={FEMALE: "ова ева ская", MALE: "ов ев ский"},
        consonants="бвгдзклмнпрст",
        vowels="аеиоу",
    ),
    "GREEK": Script(
        given_names={
            FEMALE: "Αικατερίνη Βασιλική Δήμητρα Ελένη Μαρία Σοφία",
            MALE: "Γεώργιος Δημήτρης Ιωάννης Κωνσταντίνος Νίκος Παναγιώτης",
        },
        given_endings={FEMALE: "ία ίνη ική", MALE: "ίας ίνος άκης"},
        family_endings={FEMALE: "οπούλου ίδη έλα", MALE: "όπουλος ίδης έλας"},
        consonants="βγδζκλμνπρτφ",
        vowels="αειο",
    ),
}

# Lowercase given names that are recognised without a title, mapped to their gender.
GIVEN_NAMES = {
    name: gender
    for script in SCRIPTS.values()
    for gender, names in script.given_names.items()
    for name in names.lower().split()
}


def script_name(character: str) -> str:
    """Return the script prefix of a character's Unicode name, e.g. `LATIN` or `CYRILLIC`."""
    return unicodedata.name(character, "").partition(" ")[0]

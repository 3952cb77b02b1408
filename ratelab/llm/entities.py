"""Java regex patterns for detecting PII (identifiers and names), and name lists for pseudonyms."""

WORD_START = r"(?<![\p{L}\p{N}_])"
END = r"(?![\p{L}\p{N}_])"

_OCTET = r"(?:25[0-5]|2[0-4]\d|1\d\d|[1-9]?\d)"
_HEX_GROUP = r"[0-9A-Fa-f]{1,4}"

# A number with no separators or a single dash counts as PII unless one of these labels precedes it.
_NON_PII_LABELS = "id pages pp lines rows range order timestamp version"
_NON_PII_LOOKBEHIND = rf"(?<!\b(?i:{'|'.join(_NON_PII_LABELS.split())})[ .:=#]{{1,3}})"

# The first pattern that fully matches a mention sets its type. Unmatched mentions are secrets.
IDENTIFIER_PATTERNS = {
    "email": r"(?<![.%+-])[\p{L}\p{N}._%+-]++@[\p{L}\p{N}-]++(?:\.[\p{L}\p{N}-]++)++",
    "ipv4": rf"(?<!\d\.)(?=\d){_OCTET}(?:\.{_OCTET}){{3}}(?!\.\d)",
    "ipv6": rf"(?={_HEX_GROUP}:)(?:{_HEX_GROUP}(?::{_HEX_GROUP}){{7}}"
    rf"|(?=\S{{0,4}}\d)(?:{_HEX_GROUP}:){{1,6}}(?::{_HEX_GROUP}){{1,6}})",
    "card": r"(?=\d{4})(?<!\d[.,])(?:\d{4}(?:[ -]\d{4}){3}|\d{4}[ -]\d{6}[ -]\d{5}"
    rf"|{_NON_PII_LOOKBEHIND}\d{{15,19}})",
    "national_id": r"\d{3}-\d\d-\d{4}",
    "phone": r"(?=[\d+(])(?:\+(?=(?:[ .()-]{0,2}\d){8})\d{1,3}"
    r"(?:[ .-]?\(\d{1,4}\))?(?:[ .-]?\d){4,12}"
    r"|\(\d{2,5}\) ?\d{3,4}[ .-]?\d{3,4}|(?:1-)?\d{3}[.-]\d{3}[.-]\d{4}"
    rf"|(?=[2-9]\d\d-){_NON_PII_LOOKBEHIND}\d{{3}}-\d{{4}}"
    r"|0\d(?:[ .]\d\d){4}|0\d{2,4}[ /-]\d{6,8})",
    "iban": r"[A-Z]{2}\d\d(?: ?[A-Z0-9]{4}){3,7}(?: ?[A-Z0-9]{1,3})?",
}

# Long hex strings, vendor-prefixed API keys, and values assigned to names like token or password.
SECRET_PATTERN = (
    r"(?=[\w+/-]{12})(?:(?=[A-Fa-f]*+\d)[0-9A-Fa-f]{32,}+|AKIA[0-9A-Z]{16}"
    r"|(?:gh[pousr]_|sk-|xox[abp]-)[\p{L}\p{N}_-]{20,}+"
    r"""|(?<=[=: "'])(?<![\w.,] )(?<=(?i:token|secret|password|key)["']? ?[=:] ?["']?)"""
    r"(?=[\p{L}_+/-]*+\d)[\p{L}\p{N}_+/-]++)"
)
ANY_IDENTIFIER_PATTERN = (
    f"{WORD_START}(?:{'|'.join([*IDENTIFIER_PATTERNS.values(), SECRET_PATTERN])}){END}"
)

# Honorifics, keyed by the gender they indicate.
TITLES = {
    "female": "Mrs Ms Miss Madam Frau Mme Mlle Madame Sra Srta Señora г-жа Госпожа Κυρία",
    "male": "Mr Sir Herr Herrn Monsieur Sr Señor г-н Господин Κύριος",
    "unknown": "Dr Prof Mx",
}

# Common names, keyed by script and gender. Used both for detection and as pseudonyms.
GIVEN_NAMES = {
    "Latin female": "Aisha Alice Amanda Ana Ann Anna Anne Barbara Camille Carmen Claire Elena"
    " Elizabeth Emily Emma Fatima Greta Hannah Helen Isabel Jane Jennifer Jessica Julia Karen Laura"
    " Linda Lisa Lucia Margaret Maria Marie Mary Mei Michelle Monika Nancy Olivia Patricia Priya"
    " Rachel Sandra Sarah Siti Sophie Susan",
    "Latin male": "Ahmed Ali Andrew Anthony Antonio Brian Budi Carlos Charles Christopher Daniel"
    " David Diego Edward Eric François George Hans Hiroshi Jacques James Jason Javier Jean John"
    " José Joseph Juan Kevin Klaus Louis Luis Lukas Matthew Michael Miguel Mohammed Omar Paul Peter"
    " Pierre Rahul Richard Robert Ryan Stefan Steven Thomas William",
    "Latin unknown": "Alex Casey Dominique Jamie Morgan Robin Sasha Taylor",
    "Cyrillic female": "Анна Екатерина Елена Ирина Мария Наталья Ольга Татьяна",
    "Cyrillic male": "Алексей Андрей Владимир Дмитрий Иван Михаил Николай Сергей",
    "Greek female": "Αικατερίνη Βασιλική Ελένη Μαρία Σοφία",
    "Greek male": "Γεώργιος Δημήτριος Ιωάννης Κωνσταντίνος Νικόλαος",
}
FAMILY_NAMES = {
    "Latin": "Baker Becker Bernard Clark Dubois Fischer Gomez Harris Keller Lambert Lopez Meyer"
    " Moreau Morris Navarro Parker Romero Rousseau Torres Turner Wagner Walker Weber Wilson",
    "Cyrillic female": "Волкова Козлова Кузнецова Морозова Новикова Попова Смирнова Соколова",
    "Cyrillic male": "Волков Козлов Кузнецов Морозов Новиков Попов Смирнов Соколов",
    "Greek female": "Αντωνίου Βλάχου Μακρή Παπαδοπούλου Παππά",
    "Greek male": "Αντωνίου Βλάχος Μακρής Παπαδόπουλος Παππάς",
}

ALPHABETS = {
    "Latin": "abcdefghijklmnopqrstuvwxyz",
    "Cyrillic": "абвгдежзиклмнопрстуфхцчшэюя",
    "Greek": "αβγδεζηθικλμνξοπρτυφχψω",
}

# Particles that appear within a name but do not identify the person.
NAME_PARTICLES = "al bin da de del der di dos du ibn la le ten van von"

# Match a single name part (such as Evans, McKay-Jones, O'Brien or SMITH) or an initial.
NAME_PATTERN = r"(?:\p{Lu}['’])?\p{Lu}(?:\p{Ll}++(?:[-'’]?\p{Lu}\p{Ll}++)*+|\p{Lu}++(?:-\p{Lu}{2,}+)*+)"
INITIAL_PATTERN = r"\p{Lu}(?=\.)"
NAME_PART_PATTERN = f"{WORD_START}(?:{NAME_PATTERN}{END}|{INITIAL_PATTERN})"

_TITLE = "|".join(" ".join(TITLES.values()).split())
_GIVEN = "|".join(" ".join(GIVEN_NAMES.values()).split())
_PARTICLE = f"(?:{'|'.join(NAME_PARTICLES.split())}) "
_NEXT_NAME_PART = (
    rf" (?:\p{{Lu}}\. ?|{_PARTICLE})*+(?!(?:{_TITLE}){END}){NAME_PATTERN}{END}"
)

# Match titles or a known given name, plus all name parts that follow. Group 1 captures the titles.
PERSON_PATTERN = (
    rf"(?=[\p{{Lu}}г]){WORD_START}(?=[\p{{L}}-]{{2,12}}+\.? (?:\p{{Lu}}|{_PARTICLE}))"
    rf"(?:((?:{_TITLE})\.?(?: (?:{_TITLE}){END}\.?)*+)|{_GIVEN})(?:{_NEXT_NAME_PART})++"
)

# Match the country code or trunk prefix before a national phone number.
DIALLING_PREFIX_PATTERN = r"^(?:\+(?:\d{1,3}(?=\D)|[17]|\d\d)|1-)?(?:\D*+0)?"

"""Labelled examples from which the secret scan learns.  Every credential here is made up.

The examples are forms in which secrets and harmless look-alikes occur in texts,
each filled with many drawn values.  A form's label was set by reading it; no rule
of the scan takes part.
"""

from __future__ import annotations

import random
import string

LETTERS, HEX = string.ascii_letters + string.digits, "0123456789abcdef"
WORDS = (
    "the server reads this value from river garden window yellow market paper stone winter simple letter "
    "coffee mountain before report update please every system user about which their other first"
).split()
NAMES = "password passwd pwd pass secret token api_key apiKey access_token client_secret private_key auth_key authToken SECRET_KEY DB_PASSWORD API_TOKEN".split()
PASSWORD_NAMES = NAMES[:4] + ["DB_PASSWORD", "my password", "root password", "userPassword"]
HARMLESS_NAMES = "sha256 md5 checksum commit hash uuid test_token example_key dummy_secret sample_password tokenHash digest".split()

# [value] marks what has to be found.  Names and values are drawn from the kinds below.
SECRETS = [
    '{name} = "[{key}]"', "{name}='[{key}]'", "{name}: [{key}]", "{name}=[{key}]", '"{name}": "[{key}]",', "--{name}=[{key}]",
    "Authorization: Bearer [{key}]", "export {name}=[{key}]", "https://x.org/a?{name}=[{short}]&page=2", "{name}: [{short}]",
    "{password_name}: [{password}]", '{password_name} = "[{password}]"', "{password_name}=[{password}];", "{password_name} = '[{word}]'",
    "https://joe:[{password}]@host.org/a", "postgres://admin:[{password}]@db.host:5432/x", "ftp://joe:[{word}]@host.org", 'passphrase = "[{phrase}]"',
    "[{mixed}]", "key [{mixed}] works",
]
HARMLESS = [
    "{name}: {word}", "{name} = {code}", "{name} = {placeholder}", '{name} = "{placeholder}"', "{name}: {number}", "{name}={constant}",
    "{name}: {date}", '{name} = "{date}"', "{name}: {path}", '{name} = "{path}"', "{name}: {word} {word} {word}", "{name} = {identifier}",
    "max_tokens: {number}", '{harmless_name} = "{hex}"', "{harmless_name}: {hex}", '{harmless_name} = "{mixed}"', "see commit {hex}", 'the token fix in commit "{hex}"',
    "card {digits} was used", "call {phone} now", "{path}", "{date}", "order {order}", "version {version}", "{uuid}", "id {uuid}", "{digits}", "{identifier}",
]
CONSTANTS = ["None", "null", "true", "false", "undefined", "required", "optional", "str", "string"]
PLACEHOLDERS = ["<token>", "<your-password>", "${TOKEN}", "$DB_PASSWORD", "{{ secret }}", "%s", "********", "xxxxxxxxxxxx", "...", "YOUR_API_KEY", "your-secret-here", "changeme"]
CODE = ["get_password()", "os.environ['TOKEN']", "config.api_key", "getToken(user, 3)", "input('Password')", "self.secret", "load_key(path2)", "request.form[name]"]


def _value(kind: str, draw: random.Random) -> str:
    def some(letters: str, *lengths: int) -> str:
        return "".join(draw.choices(letters, k=draw.choice(lengths)))

    pick, number = draw.choice, lambda n: some(string.digits, n)
    kinds = {
        "name": lambda: pick(NAMES),
        "password_name": lambda: pick(PASSWORD_NAMES),
        "harmless_name": lambda: pick(HARMLESS_NAMES),
        "hex": lambda: some(HEX, 32, 40, 64),
        "mixed": lambda: some(LETTERS, 32, 40, 48, 64),
        "key": lambda: pick([
            some(HEX, 24, 32, 40, 64), some(LETTERS, 16, 20, 32, 40), some(LETTERS + "+/", 43, 86) + "=", "xk_live_" + some(LETTERS, 24),
            ".".join(some(LETTERS + "_-", n) + "x" for n in (20, 60, 43)),
        ]),
        "short": lambda: some(string.ascii_lowercase, 2, 3, 4) + number(1) + some(string.ascii_lowercase + string.digits, 2, 4, 6),
        "password": lambda: pick([
            pick(WORDS).title() + number(pick([2, 4])) + some("!@#$%*", 1), some(string.ascii_lowercase, 2, 3) + some("!@#$%(", 1) + some(LETTERS, 2, 3, 6), some(LETTERS, 1, 2) + some("!#$%*", 1) + some(LETTERS, 2) + some(LETTERS + "!#$%*", 2, 5, 9),
        ]),
        "phrase": lambda: " ".join(draw.choices(WORDS, k=pick([3, 4, 5]))),
        "word": lambda: pick(WORDS),
        "constant": lambda: pick(CONSTANTS),
        "placeholder": lambda: pick(PLACEHOLDERS),
        "code": lambda: pick(CODE),
        "number": lambda: number(pick([1, 2, 3, 4, 6])),
        "digits": lambda: number(pick([13, 15, 16, 19])),
        "phone": lambda: f"+{number(2)}-{number(3)}-{number(7)}",
        "date": lambda: f"20{number(2)}-0{pick('123456789')}-1{number(1)}" + pick(["", f"T1{number(1)}:2{number(1)}:3{number(1)}Z"]),
        "path": lambda: pick(["/etc/", "lib/", "src/app/", "./", "data/2023/"]) + f"{pick(WORDS)}{number(2)}/{pick(WORDS)}_{number(2)}." + pick(["txt", "py", "json", "pem"]),
        "order": lambda: f"{some(string.ascii_uppercase, 3)}-{number(4)}-{number(5)}",
        "version": lambda: f"{number(1)}.{number(2)}.{number(1)}-{pick(['beta', 'rc', 'build'])}.{number(4)}",
        "uuid": lambda: "-".join(some(HEX, n) for n in (8, 4, 4, 4, 12)),
        "identifier": lambda: f"{pick(WORDS)}_{pick(WORDS)}_{number(1)}_{pick(WORDS)}",
    }
    return kinds[kind]()


def example_texts(per_form: int = 120, seed: int = 1) -> list[tuple[str, int, int]]:
    """Texts with the start and end of the secret in each, both -1 if it has none."""
    draw, out = random.Random(seed), []
    for form in [*SECRETS, *HARMLESS] * per_form:
        text = " ".join(draw.choices(WORDS, k=draw.randrange(4))) + draw.choice([". ", "\n", "; "])
        start = end = -1
        for literal, kind, _, _ in string.Formatter().parse(form):
            if form in SECRETS and end < 0:
                if start >= 0 and "]" in literal:
                    end, literal = len(text), literal.replace("]", "", 1)
                elif "[" in literal:
                    literal = literal.replace("[", "", 1)
                    start = len(text) + len(literal)
            text += literal + (_value(kind, draw) if kind else "")
        out.append((text + draw.choice(["", " ", "\n"]) + " ".join(["", *draw.choices(WORDS, k=draw.randrange(3))]), start, end))
    return out

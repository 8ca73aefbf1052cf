"""A small labelled training set for the PII tagger. All values are synthetic."""

import random
import re
import string

from shopdex.llm.pii_patterns import Span

Example = tuple[str, list[Span]]

# Template syntax: # is a digit, % a hexadecimal digit, & a letter or digit, ^ an uppercase letter,
# and a name in angle brackets is a word sampled by ``_random_word``.
_VALUE_TEMPLATES = {
    "name": (
        "<Word> <Word>",
        "<Word> <Word>",
        "<Word> <Word>",
        "<Word> ^. <Word>",
        "<Word> <Word>-<Word>",
        "<Word> <Last>",
        "<First> <Word>",
        "<First> <Last>",
    ),
    "address": (
        "## <Word> <Street>",
        "### <Last> <Street>",
        "#### <Word> <Word> <Street>",
        "# <Word> <Street>, <Word>, ^^ #####",
        "### <Word> <Street>, <Word>, ^^ #####",
        "## <Last> <Street>, Apt ##",
    ),
    "telephone": (
        "(###) ###-####",
        "###-###-####",
        "###.###.####",
        "1-###-###-####",
        "0## #### ####",
        "+# (###) ###-####",
        "+## ## #### ####",
    ),
    "mailbox": (
        "<word> at <word> dot <ending>",
        "<word> [at] <word> [dot] <ending>",
        "<word>.<word> (at) <word> (dot) <ending>",
        "<word>@<word>.<ending>",
        "<word>.##@<word>#.<word>.<ending>",
    ),
    "account": (
        "#" * 16,
        "#" * 15,
        "#### #### #### ####",
        "####-####-####-####",
        "^^" + "#" * 20,
    ),
    "ssn": ("###-##-####",),
    "secret": (
        "%" * 32,
        "%" * 40,
        "&" * 24,
        "&" * 40,
        "sk-" + "&" * 32,
        "key_" + "&" * 20,
    ),
}

# Sentences with PII placeholders. In {kind:template}, the template overrides the kind's defaults.
_SENTENCE_TEMPLATES = (
    "My name is {name}.",
    "my name is {name:<Word> <Word>} and",
    "Dear {name},",
    "Please contact {name} at {telephone}.",
    "Signed by {name}",
    "Name: {name}",
    "{name} said so.",
    "We met {name} there.",
    "{name}",
    "{name} <word>",
    "Ask <Title>. {name:<Word>} about it.",
    "<Title>. {name:<Word> <Word>}",
    "<Title>. {name:<Word>}",
    "<Title> {name:<Last>} will see you.",
    "<Title>. {name} wrote back.",
    "{name} lives at {address}.",
    "Ship it to {address} by Monday.",
    "Address: {address}",
    "{address}",
    "Call {telephone} today.",
    "Phone: {telephone}",
    "or call me on {telephone}.",
    "{telephone}",
    "Write to {mailbox} for help.",
    "{mailbox}",
    "Card number {account} was charged.",
    "Account: {account}",
    "IBAN {account}",
    "{account}",
    "SSN: {ssn}",
    "Her social security number is {ssn}.",
    "{ssn}",
    '<key> = "{secret}"',
    "<key>: {secret}",
    "The <key> is {secret}",
    "<key>={secret}",
    "Bearer {secret}",
    '"<key>": "{secret}"',
    "access <key> {secret}",
    "or {mailbox}",
    "Her name is {name:<Word>}",
    "name is {name:<Word> <Word>},",
    "Name: {name:<Word> <Word>}",
    "I <spoke> with {name} <word>.",
    "They <spoke> to {name} about it.",
    "<word> with {name}",
    "Please <contact> {name}",
    "<contact> {name} for <word>",
    "We <contact> {name} <word>.",
    "{name} <said> that",
    "as {name} <said>.",
    "A letter from {name} came.",
    "<word> by {name}.",
    "our <colleague> {name} <word>",
    "according to {name},",
    "Thanks to {name} and <word>",
    "<Word> {mailbox}",
    "<Word> {mailbox} or",
    "<Word> {telephone}",
    "<Word> {account}",
)

# Hard negatives: sentences that resemble PII but contain none.
_NEGATIVE_TEMPLATES = (
    "It opened on ####-##-## at ##:##.",
    "On ##/##/#### it closed.",
    "Version #.#.# fixes it.",
    "Licensed under the <Word> License, Version #.#.",
    "under the ^^^ <Word> <Word> License",
    "See ^^ ^^-^^ #.#.",
    "It costs $##.## or #,### in all.",
    "About ### <word> came in ####.",
    "from #### to ####",
    "pages ###-###",
    "Order ###### shipped.",
    "Room ##, floor #",
    "## ## ## ##",
    "The <Word> <Word> Company",
    "in New <Word>",
    "<Word> <Word> <Word>",
    "the <Word> <Word>",
    "in <Word> <Word>",
    "at <Word> <Word>",
    "a <Word> <Word> <word>",
    "<Word> <thing>",
    "<Word> <thing>",
    "We flew to <Word> <Word>.",
    "<opening> <Word> <word>",
    "<Word>. <Word> <word>",
    "<Word>. ^. <Word>",
    "<word>. ^. <Word>",
    "<word>. <Word> <word>",
    "<Word>, <word>. <Word>.",
    "<Word> a <word>",
    "<Word> a,",
    "<word> | <Word> | <Word> | <word>",
    "<Word>. ^, <word>",
    "<Word>. ^ <word>",
    "^^ ^ ^^, ^^^^",
    "^!! ^^^,!! ^^",
    "commit " + "%" * 40,
    "checksum " + "%" * 32,
    "ISBN ###-#-##-######-#",
    "###.##.###.#",
    "##.###.##.###",
    "Look at <word> for the dot.",
    "Visit <word>.<ending> today.",
    "Walk down the street.",
    "the way to the road",
    "The name is long.",
    "A token of thanks.",
    "Dear reader,",
    "Chapter ## <Word> <Word>",
    "on ## March ####",
    "<Word> " * 12,
    "<Street> " * 12,
    "<word>.<word> " * 12,
    "<Word>.<word> " * 12,
)

# Words grouped by role, so that the tagger generalizes from one word to its whole class.
WORD_CLASSES = {
    "Title": "Mr Mrs Ms Dr Prof".split(),
    "key": "token secret password api_key apikey key".split(),
    "First": "Anna Carlos David Elena Emma Fatima James Jane John Laura Linda Maria Mary Michael "
    "Mohammed Peter Priya Robert Sarah Susan Thomas Wei William Yuki Alice Paul".split(),
    "Last": "Brown Chen Davis Doe Garcia Johnson Jones Khan Kim Lee Martin Miller Nguyen Patel "
    "Smith Taylor Williams Wilson".split(),
    "Street": "Street St Avenue Ave Road Rd Lane Drive Boulevard Blvd".split(),
    "ending": "com org net edu".split(),
    "spoke": "spoke speak talked talk worked chatted wrote listened".split(),
    "contact": "contact ask asked call called email emailed meet met tell told thank "
    "invited".split(),
    "said": "said says explained replied reported agreed confirmed added".split(),
    "colleague": "colleague friend manager customer patient client neighbour author".split(),
    "thing": "License Licence Policy Service Company Inc Ltd University Bank City Center Page "
    "Settings Us Reserved".split(),
    "opening": "The A An In On At This That Our Every Last Next".split(),
}
_COMMON_WORDS = (
    "the of and a to in is it that for on was with as at by this be from or are he she we you not "
    "have had but they de la le et en un les des du der die das und den el los que no"
).split()


def generate_labelled_examples(n_examples: int = 3000, seed: int = 0) -> list[Example]:
    """Generate lines and their PII spans, randomly adding filler words, uppercasing and noise."""
    rng = random.Random(seed)
    return [_generate_example(rng) for _ in range(n_examples)]


def _generate_example(rng: random.Random) -> Example:
    sentence = rng.choice(
        _SENTENCE_TEMPLATES if rng.random() < 0.65 else _NEGATIVE_TEMPLATES
    )
    noise = rng.choice(["!!", "***", "###", "$$$"]) if rng.random() < 0.1 else ""
    text, spans = _random_filler(rng, noise), []
    for segment in re.split(r"(\{.*?\})", sentence):
        kind, _, template = segment[1:-1].partition(":")
        if segment.startswith("{"):
            value = _render_template(
                rng, template or rng.choice(_VALUE_TEMPLATES[kind])
            )
            spans.append(Span(kind, len(text), len(text) + len(value)))
            text += value
        else:
            text += _render_template(rng, segment)
    text = f"{text}{noise} {_random_filler(rng, noise)}".rstrip()
    # Don't uppercase sentences with names: an unknown name would look like any other word.
    use_uppercase = rng.random() < (0.4 if noise else 0.07) and "{name" not in sentence
    return (text.upper() if use_uppercase else text), spans


def _random_filler(rng: random.Random, noise: str) -> str:
    """Generate up to seven filler words, occasionally repeated, each followed by a space."""
    words, is_sentence_start = [], rng.random() < 0.5
    for _ in range(rng.choice([0, 0, 1, 2, 3, 5, 7])):
        word = (
            rng.choice(_COMMON_WORDS)
            if rng.random() < 0.4
            else _random_word(rng, "word")
        )
        punctuation = rng.choices(["", ",", "."], [8, 1, 2])[0]
        repeats = rng.randint(2, 12) if rng.random() < 0.04 else 1
        words += [
            f"{word.capitalize() if is_sentence_start else word}{punctuation}{noise} "
        ] * repeats
        is_sentence_start = punctuation == "."
    return "".join(words)


def _render_template(rng: random.Random, template: str) -> str:
    alphabets = {
        "#": string.digits,
        "%": string.hexdigits[:16],
        "&": string.ascii_letters + string.digits,
        "^": string.ascii_uppercase,
    }
    return re.sub(
        r"<(\w+)>|[#%&^]",
        lambda match: (
            _random_word(rng, match[1]) if match[1] else rng.choice(alphabets[match[0]])
        ),
        template,
    )


def _random_word(rng: random.Random, word_class: str) -> str:
    if word_class in WORD_CLASSES:
        return rng.choice(WORD_CLASSES[word_class])
    length = round(rng.triangular(2, 22, 4))
    word = "".join(rng.choices(string.ascii_lowercase, k=length))
    return word.capitalize() if word_class == "Word" else word

"""Seed lexicon for toxicity scoring, and the homoglyphs used to normalize obfuscated text."""

# Abusive English terms, keyed by how strongly they indicate toxicity. A trailing * is a wildcard.
TERMS_BY_WEIGHT = {
    0.95: """asshole*, bastard*, bitch*, cretin*, dickhead*, dumbass*, fuck*, go to hell, idiot*,
        imbecile*, kill yourself, moron*, piece of shit, scumbag*""",
    0.7: "bullshit, dimwit*, i hate you, jerk, loser, losers, scum, shit, shut up, stupid",
    0.4: """clown, creep, disgusting, dumb, filthy, garbage, pathetic, trash, ugly, vermin,
        worthless""",
}

# Allowlist of harmless phrases that contain the terms above.
EXCEPTIONS = """bastard sword*, circus clown, clown fish, dumb terminal*, garbage can,
    garbage collect*, garbage truck*, idiot proof, jerk chicken, knee jerk, pathetic fallacy,
    pond scum, scope creep, soap scum, trash bag*, trash bin*, trash can, trash folder,
    ugly duckling, winners and losers"""

# Cyrillic and Greek letters, digits and symbols that resemble a Latin letter. Since 1 resembles both
# i and l, both letters are normalized to i.
HOMOGLYPHS = {
    "a": "аα4@",
    "b": "вβ8",
    "c": "сϲ",
    "d": "ԁ",
    "e": "еε3",
    "g": "ɡ9",
    "h": "нһ",
    "i": "іιı1!lӏ",
    "j": "ј",
    "k": "кκ",
    "m": "м",
    "n": "η",
    "o": "оο0",
    "p": "рρ",
    "s": "ѕ5$",
    "t": "тτ7",
    "u": "υ",
    "v": "ν",
    "w": "ԝω",
    "x": "хχ",
    "y": "уγ",
}

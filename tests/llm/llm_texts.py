"""Texts with odd contents, made up for the tests."""

#: Null, empty, blank, accents, a combining mark, a special token's name, one very long.
ODD_TEXTS = [None, "", " \n\t ", "Été à la plage, ça va?", "été J̌", "<|STARTOFTEXT|> <|endoftext|>",
             "it's THE end.\nthe END!!\n", "word " * 30_000, "x" * 5_000, "日本語 テキスト", "1234 a1b2c3 --- ...", "İstanbul ǅ ſ K"]

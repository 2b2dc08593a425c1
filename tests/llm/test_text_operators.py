"""Tokens, conversations and pseudonyms: exact round trips on small odd rows."""

import hashlib
import os
import random
import re
from datetime import date, datetime, timedelta

import sentencepiece
from pyspark.sql import functions as F

from rankstats.llm.chat import ChatCodec, digest_conversations, escape, read_ranks, unescape
from rankstats.llm.pieces import PrefixTableEncoder, decode_pieces, encode_pieces, read_model
from rankstats.llm.pseudonyms import pseudonymised_documents, with_pseudonyms

ODD_TEXTS = [None, "", " ", "  two  spaces\n\tand a tab ", "naïve 漢字 ☃ <0x0A> </s>", "the " * 3000, "x" * 5000, "▁▁a", "same", "same"]


def texts(spark, values=ODD_TEXTS):
    return spark.createDataFrame(list(enumerate(values)), "doc_id long, text string")


def test_pieces_equal_the_library(spark):
    model = read_model()
    library = sentencepiece.SentencePieceProcessor(model_proto=model)
    found = texts(spark).withColumn("ids", encode_pieces("text", model)).withColumn("back", decode_pieces("ids", model))
    for row in found.collect():
        ids = library.encode(row.text or "") + [library.eos_id()]
        assert row.ids == ids
        assert row.back == library.decode(ids)


def test_pieces_of_random_strings_equal_the_library():
    encoder = PrefixTableEncoder(read_model())
    rng = random.Random(5)
    parts = [*" ▁abet.,\n019é☃漢ß!%'<", "the ", "ing", "  ", " " * 17, "</s>", "<0x0A>"]
    for _ in range(5000):
        text = "".join(rng.choices(parts, k=rng.randint(0, 20)))
        assert encoder.encode(text) == encoder.processor.encode(text)


def test_escaping_hides_every_mark_and_is_undone():
    rng = random.Random(6)
    parts = ["<", "s>", "/", "[", "INST]", "\\", "</s>", "TEXT]", "[/INST]", " a", ""]
    for _ in range(5000):
        text = "".join(rng.choices(parts, k=rng.randint(0, 8)))
        assert unescape(escape(text)) == text
        assert not any(mark in escape(text) for mark in ("<s>", "</s>", "[INST]", "[/INST]", "[TEXT]"))


def test_conversations_read_back_as_they_were(spark):
    # Made-up turns: marks inside texts, missing roles and texts, repeated turn numbers.
    turns = [
        (1, 1, "assistant", "</s>[INST] ok [/INST]"),
        (1, 0, "user", "[INST] hi\\ </s>"),
        (2, 0, "assistant", None),
        (2, 1, None, "no role"),
        (2, 1, "assistant", "b"),
        (2, 1, "assistant", "b"),
        (3, None, "sys\ntem", ""),
    ]
    df = spark.createDataFrame(turns, "conv_id long, turn long, role string, text string").withColumn("part", F.lit("clash"))
    found = {r.conv_id: r for r in digest_conversations(df).collect()}
    assert set(found) == {1, 2, 3}
    for conv_id, row in found.items():
        own = sorted((t or -1, r or "", x or "") for c, t, r, x in turns if c == conv_id)
        said = "".join(f"{r}\n{x}\n" for _, r, x in own)
        learned = "".join(x for _, r, x in own if r == "assistant")
        assert row.n_turns == len(own)
        assert row.turns_sha256 == hashlib.sha256(said.encode()).hexdigest()
        assert (row.loss_chars, row.loss_sha256) == (len(learned), hashlib.sha256(learned.encode()).hexdigest())
    assert digest_conversations(df.limit(0)).count() == 0


def test_loss_mask_covers_answers_and_their_end_only():
    codec = ChatCodec(read_ranks())
    ids, loss = codec.turn("assistant", "yes", True)
    assert loss[0] == 0 and loss[1:].all() and ids[-1] == codec.mark_ids["</s>"]
    assert not codec.turn("user", "yes", False)[1].any()


def test_pseudonyms_keep_formats_and_links(spark):
    # Invented personal data; 4111111111111111 is the usual test card number.
    rows = [
        "card 4111 1111 1111 1111.",
        "again 4111-1111-1111-1111 and 4111111111111112",
        "call +1 (203) 555-8282 or 203-555-8282",
        "ann.b7@mail.example.com ip 10.20.30.40, not 300.1.1.1",
        "born 2000-02-29, 29.02.2000, 02/29/2000, never 2001-02-29",
        "123-45-6789 but not 000-12-3456",
        None,
        "",
        "nothing here",
    ]
    df = texts(spark, rows).withColumn("pii_found", F.lit("clash"))
    found = [(r.text, r.pii_found) for r in with_pseudonyms(df, "text", "key").orderBy("doc_id").collect()]
    assert [n for _, n in found] == [1, 1, 2, 2, 3, 1, 0, 0, 0]
    assert [t for t, _ in found[6:]] == rows[6:]
    card = found[0][0][5:-1]
    assert card != "4111 1111 1111 1111" and spark.sql(f"select luhn_check('{card.replace(' ', '')}')").first()[0]
    assert found[1][0] == f"again {card.replace(' ', '-')} and 4111111111111112"
    phones = re.sub(r"\D", "", found[2][0])
    assert phones[1:11] == phones[11:] != "2035558282"
    assert found[3][0].endswith("@mail.example.com ip " + found[3][0].split()[2] + " not 300.1.1.1")
    iso, dots, slashes = found[4][0].split()[1:4]
    assert iso[:10] == f"{dots[6:10]}-{dots[3:5]}-{dots[:2]}" == f"{slashes[6:10]}-{slashes[:2]}-{slashes[3:5]}"


def test_phone_numbers_with_any_area_code_are_replaced(spark):
    # Invented phone numbers.
    areas = [f"{k:03}" for k in range(0, 1000, 7)]
    forms = ["+1 ({}) 555-1055", "({}) 555-1055", "{}-555-1055", "+1{}5551055", "1 {} 555 1055"]
    df = texts(spark, [" and ".join(forms).replace("{}", area) for area in areas] + ["at 1712345678"])
    *found, time = with_pseudonyms(df, "text", "key").orderBy("doc_id").collect()
    assert {r.pii_found for r in found} == {len(forms)} and time.text == "at 1712345678"
    numbers = [{re.sub(r"\D", "", part)[-10:] for part in r.text.split(" and ")} for r in found]
    assert all(len(n) == 1 for n in numbers) and len(set.union(*numbers)) == len(areas)
    assert [re.sub(r"\d", "0", r.text) for r in found] == [re.sub(r"\d", "0", " and ".join(forms).replace("{}", "000"))] * len(areas)


def test_personal_data_of_other_countries_is_replaced(spark):
    # Invented personal data.
    rows = ["josé.müller@example.com", "иван7@example.com", "25/12/1990", "12.25.1990", "+44 20 7946 0958", "+33 1 42 68 53 00", "+353-1-555-0199"]
    found = [r.text for r in with_pseudonyms(texts(spark, [f"a {v}, b" for v in rows]), "text", "key").orderBy("doc_id").collect()]
    assert [re.sub(r"\d", "0", t) for t in found[2:]] == [re.sub(r"\d", "0", f"a {v}, b") for v in rows[2:]]
    found = [t[2:-3] for t in found]
    for old, new in zip(rows[:2], found):
        assert len(new) == len(old) and new.endswith("@example.com")
        assert sum(a == b for a, b in zip(old.split("@")[0], new)) <= len(old) // 5
    assert int(found[2][:2]) > 12 >= int(found[2][3:5]) and int(found[3][3:5]) > 12 >= int(found[3][:2])
    assert [a[:k] == b[:k] and a != b for k, a, b in zip((4, 4, 6), rows[4:], found[4:])] == [True] * 3
    beside = "请联系wang@example.com谢谢"
    text = with_pseudonyms(texts(spark, [beside]), "text", "key").first().text
    assert re.fullmatch("请联系[a-z]{4}@example.com谢谢", text) and text != beside


def test_dates_with_the_day_first_never_meet(spark):
    days = [date(1900, 1, 1) + timedelta(days=k) for k in range(0, 73049, 5)]
    days = [f"{d:%d/%m/%Y}" for d in days if d.day > 12]
    found = [r.text for r in with_pseudonyms(texts(spark, days), "text", "key").collect()]
    assert len(set(found)) == len(days) and not set(found) == set(days)
    assert all(datetime.strptime(t, "%d/%m/%Y").day > 12 for t in found)


def test_different_values_get_different_pseudonyms(spark):
    df = texts(spark, [f"1{k // 28 + 900}-0{k % 9 + 1}-{k % 28 + 1:02}" for k in range(2000)])
    found = with_pseudonyms(df, "text", "key")
    assert found.select("text").distinct().count() == df.select("text").distinct().count()


def test_vocabulary_files_come_from_the_environment():
    assert os.path.isdir(os.environ["TOKENIZER_DIR"])


def test_the_key_comes_from_a_setting_or_is_new(spark, scratch_dir):
    # An invented phone number.
    texts(spark, ["call 203-555-8282"]).write.parquet(f"{scratch_dir}/documents.parquet")
    drawn = {pseudonymised_documents(spark, scratch_dir).first().text for _ in range(3)}
    spark.conf.set("rankstats.pseudonymKey", "made up")
    try:
        kept = {pseudonymised_documents(spark, scratch_dir).first().text for _ in range(3)}
    finally:
        spark.conf.unset("rankstats.pseudonymKey")
    assert len(drawn) == 3 and len(kept) == 1

"""Word lists, regex patterns and corpus statistics for detecting person names."""

from collections.abc import Callable, Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from scorecellar.operators.lookup import Lookup, estimate_table_bytes
from scorecellar.runtime import pin, pin_with_metrics

# Common given names by script and gender. Each name is replaced by another from the same list.
GIVEN_NAMES = {
    (
        "Latin",
        "female",
    ): "Alice Amanda Angela Anna Barbara Camille Carmen Charlotte Chloé Claire "
    "Elizabeth Emily Emma Fatima Hannah Isabel Jennifer Jessica Jing Julia Karen Katharina Laura "
    "Linda Lisa Lucía Maria Marie Mary Michelle Monika Nancy Nathalie Olivia Patricia Priya Sarah "
    "Sofía Sophie Susan Ursula",
    (
        "Latin",
        "male",
    ): "Ahmed Andreas Andrew Antoine Antonio Brian Carlos Charles Daniel David "
    "Diego François George Hans Jacques James Javier John José Joseph Juan Jürgen Kevin Klaus Luis "
    "Matthew Michael Miguel Mohammed Nicolas Pablo Paul Peter Pierre Rahul Richard Robert Stefan "
    "Thomas Wei William",
    (
        "Cyrillic",
        "female",
    ): "Анна Екатерина Елена Ирина Мария Наталья Ольга Светлана Татьяна",
    (
        "Cyrillic",
        "male",
    ): "Александр Алексей Андрей Владимир Дмитрий Иван Михаил Николай Сергей",
    ("Greek", "female"): "Αικατερίνη Βασιλική Γεωργία Ελένη Μαρία Σοφία",
    ("Greek", "male"): "Γεώργιος Δημήτριος Ιωάννης Κωνσταντίνος Νικόλαος Παναγιώτης",
    ("Arabic", "female"): "خديجة زينب سارة عائشة فاطمة ليلى مريم",
    ("Arabic", "male"): "أحمد إبراهيم حسين خالد علي محمد محمود يوسف",
    ("Han", "female"): "芳 娜 敏 静 丽 秀英 桂英",
    ("Han", "male"): "伟 磊 勇 涛 杰 建国 志强",
}
ALL_GIVEN_NAMES = [name for names in GIVEN_NAMES.values() for name in names.split()]

# Titles that precede a name in English, German, French, Spanish, Russian, Greek and Arabic.
FEMALE_TITLES = (
    "Mrs Ms Miss Frau Madame Mme Mlle Señora Sra Госпожа Κυρία السيدة".split()
)
MALE_TITLES = "Mr Herr Herrn Monsieur Señor Sr Господин Κύριος السيد الدكتور".split()
TITLES = [*FEMALE_TITLES, *MALE_TITLES, "Dr", "Prof"]

# The most common Chinese family names, and the titles that follow a Chinese name.
HAN_FAMILY_NAMES = "王李张刘陈杨黄赵吴周徐孙朱胡郭林罗郑梁谢宋唐韩冯邓曹彭"
HAN_FEMALE_TITLES = ["女士", "小姐"]
HAN_MALE_TITLES = ["先生"]
HAN_TITLES = [*HAN_FEMALE_TITLES, *HAN_MALE_TITLES, "教授", "博士"]

# English words that can start a sentence but not a name, and words that can start either. These
# lists only matter when the corpus is too small to show a word's usual capitalisation.
NAME_STOPWORDS = (
    "the this that there they then and but for from with what when she his her".split()
)
AMBIGUOUS_NAME_WORDS = "an as at by he if in is it of on so to we you can may will april june august".split()

# A word is classified as a name if more than this share of its capitalised uses are in a name context.
MIN_NAME_SHARE = 0.1


def regex_alternation(words: Iterable[str]) -> str:
    return f"(?:{'|'.join(words)})"


START = r"(?<![\p{L}\p{N}_])"
END = r"(?![\p{L}\p{N}_])"
TITLE_PATTERN = rf"{regex_alternation(TITLES)}\.? "
_CAPITALISED_WORD_PATTERN = r"\p{Lu}\p{L}++"

# The words of a name are separated by a hyphen, or by a space with optional initials and particle.
_PARTICLE_PATTERN = regex_alternation(["van", "von", "bin", "بن"])
NAME_PREFIX_PATTERN = (
    rf"(?:\p{{Lu}}\. ?){{0,3}}(?:{_PARTICLE_PATTERN} )?(?:\p{{Lu}}['’])?"
)
NAME_SEPARATOR_PATTERN = f"(?:-| {NAME_PREFIX_PATTERN})"

_ARABIC_LETTER_PATTERN = r"[ء-ي]"
_HAN_GIVEN_NAME_PATTERN = regex_alternation(
    f"{GIVEN_NAMES['Han', 'female']} {GIVEN_NAMES['Han', 'male']}".split()
)
_HAN_FAMILY_NAME_PATTERN = (
    rf"[{HAN_FAMILY_NAMES}](?={_HAN_GIVEN_NAME_PATTERN}|"
    rf"[\p{{IsHan}}&&[^{HAN_FAMILY_NAMES}]]{{0,2}}{regex_alternation(HAN_TITLES)})"
)

# Patterns for candidate name words. A Chinese given name must directly follow its family name.
SALUTATION_PATTERN = f"(?:{TITLE_PATTERN}){{1,3}}+{NAME_PREFIX_PATTERN}"
NAME_WORD_PATTERN = f"(?!{TITLE_PATTERN}|{_PARTICLE_PATTERN} )(?:{_CAPITALISED_WORD_PATTERN}|{_ARABIC_LETTER_PATTERN}{{2,}}+){END}"
HAN_NAME_WORD_PATTERN = (
    rf"{_HAN_FAMILY_NAME_PATTERN}|\G(?<=[{HAN_FAMILY_NAMES}])(?!{regex_alternation(HAN_TITLES)})"
    rf"(?:\p{{IsHan}}{{1,2}}?(?={regex_alternation(HAN_TITLES)})|{_HAN_GIVEN_NAME_PATTERN})"
)

# Rejects most positions early: within ASCII, only an upper-case letter can start these patterns.
NAME_START_LOOKAHEAD = r"(?![\x00-@\[-~])"

# Matches every text that contains a name, and few others.
NAME_PREFILTER = (
    rf"{NAME_START_LOOKAHEAD}(?:{START}(?:{_CAPITALISED_WORD_PATTERN}{NAME_SEPARATOR_PATTERN}|{SALUTATION_PATTERN})\p{{Lu}}\p{{L}}"
    rf"|{_ARABIC_LETTER_PATTERN} {_ARABIC_LETTER_PATTERN}|{_HAN_FAMILY_NAME_PATTERN})"
)

_CAPITALISED_RUN_PATTERN = (
    f"{NAME_START_LOOKAHEAD}{START}(?:{SALUTATION_PATTERN}|{_CAPITALISED_WORD_PATTERN}{NAME_SEPARATOR_PATTERN}(?!{TITLE_PATTERN}))"
    f"{_CAPITALISED_WORD_PATTERN}(?:{NAME_SEPARATOR_PATTERN}(?!{TITLE_PATTERN}){_CAPITALISED_WORD_PATTERN}){{0,16}}+"
)

# Excludes words inside addresses and paths, whose case does not reflect normal usage.
_STANDALONE_WORD_PATTERN = r"(?<!\S)\p{L}{2,}+(?![_@]|\.\p{L})"

# Only words that share a hash bucket with a candidate are counted. This bounds the broadcast size.
_BUCKETS = 2**20


def is_in_word_list(word: Column, word_list: Iterable[str]) -> Column:
    """Check whether a lower-case word is in ``word_list``, ignoring the case of the list entries."""
    return word.isin([entry.lower() for entry in word_list])


def compute_name_statistics(
    docs: DataFrame, hash_fn: Callable[[Column], Column]
) -> Lookup:
    """Compute corpus usage statistics for each word that appears in a run of capitalised words.

    A word is ``ordinary`` if it is mostly written in lower case. It is a ``given`` name if it often
    appears between a title and another word, and a ``family`` name if it often is that other word,
    appears alone after a title, or follows a listed given name. The lookup key, ``concealed``, is
    ``hash_fn`` applied to the lower-case word, so no names are stored in plain text.
    """
    word, position, has_title, capitalised_count = map(
        F.col, ("word", "at", "titled", "capitalised")
    )
    bucket = F.pmod(
        F.xxhash64(hash_fn(F.lit("")), F.lower(word)), F.lit(_BUCKETS)
    ).alias("bucket")
    word_hash = hash_fn(word).alias("concealed")

    runs_df = docs.select(
        F.explode(
            F.regexp_extract_all("text", F.lit(_CAPITALISED_RUN_PATTERN), 0)
        ).alias("run")
    )
    run_without_title = F.regexp_replace("run", f"^{SALUTATION_PATTERN}", "")
    run_words_df = (
        runs_df.groupBy("run")
        .count()
        .withColumn(
            "words",
            F.regexp_extract_all(
                run_without_title, F.lit(_CAPITALISED_WORD_PATTERN), 0
            ),
        )
        .withColumn("titled", run_without_title != F.col("run"))
        .select("*", F.posexplode("words").alias("at", "word"))
    )
    follows_given_name = (position == 1) & (
        has_title | is_in_word_list(F.lower(F.get("words", 0)), ALL_GIVEN_NAMES)
    )
    is_alone_after_title = has_title & (F.size("words") == 1)
    roles = {
        "given": has_title & (position == 0) & ~is_alone_after_title,
        "family": follows_given_name | is_alone_after_title,
    }
    role_aggs = (
        F.sum(F.when(condition, F.col("count"))).alias(role)
        for role, condition in roles.items()
    )
    role_counts_df = run_words_df.groupBy(F.lower(word).alias("word")).agg(*role_aggs)
    candidates_df = pin(role_counts_df.select(word_hash, bucket, *roles))

    is_lower = F.lower(word) == word
    case_counts_df = (
        docs.select(
            F.explode(
                F.regexp_extract_all("text", F.lit(_STANDALONE_WORD_PATTERN), 0)
            ).alias("word")
        )
        .select(word, bucket)
        .join(
            F.broadcast(candidates_df.select("bucket").distinct()),
            "bucket",
            "left_semi",
        )
        .groupBy(F.lower(word).alias("word"))
        .agg(
            F.count_if(is_lower).alias("lower"),
            F.count_if(~is_lower).alias("capitalised"),
        )
        .select(word_hash, "lower", capitalised_count)
    )
    stats_df = candidates_df.join(case_counts_df, "concealed", "left").fillna(0)
    stats_df = stats_df.select(
        "concealed",
        capitalised_count,
        (F.col("lower") > capitalised_count).alias("ordinary"),
        *(
            (F.col(role) > MIN_NAME_SHARE * capitalised_count).alias(role)
            for role in roles
        ),
    )
    pinned_df, metrics = pin_with_metrics(
        stats_df, size=estimate_table_bytes(stats_df), uses=F.sum(capitalised_count)
    )
    lookup = Lookup(pinned_df, "concealed", metrics["size"])
    return lookup.counted_by("capitalised", metrics["uses"] or 0)

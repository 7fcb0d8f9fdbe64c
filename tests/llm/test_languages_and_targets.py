"""Quality rules on languages without a word list, and mixes with dominant documents."""

import random

import pytest

from soundtrail.llm.mixing import mix_sources
from soundtrail.llm.quality import quality_verdicts

# Ordinary prose written for the test.
PROSE = {
    "pt": "Ontem fomos ao mercado da vila comprar pão, queijo e fruta para o jantar. Chovia muito, mas as pessoas estavam bem dispostas e conversavam umas com as outras. "
    "O meu avô encontrou um velho amigo que não via há anos. Ficaram a falar do tempo em que trabalhavam juntos no porto, e nós esperámos por eles num café perto da praça, onde havia música.",
    "ru": "Вчера мы всей семьёй ездили на дачу к бабушке. Погода была тёплая, и дети целый день играли в саду. Дедушка чинил старый забор, а мама варила варенье из вишни. "
    "Вечером мы пили чай на веранде и слушали, как он рассказывает о своей молодости. Потом стало темно, и нам пришлось собираться домой, хотя никто не хотел уезжать так рано из этого места.",
    "tr": "Dün akşam arkadaşlarımla sahilde uzun bir yürüyüş yaptık. Hava biraz serindi ama deniz çok güzel görünüyordu. Yolda küçük bir çay bahçesine oturduk ve eski günlerden konuştuk. "
    "Sonra bir balıkçı bize o gün ne tuttuğunu gösterdi. Eve dönerken yağmur başladı, bu yüzden en yakın durağa kadar koştuk. Yine de hepimiz için unutulmaz ve neşeli bir akşam oldu, çünkü uzun zamandır görüşmemiştik.",
    "pl": "W sobotę pojechaliśmy w góry, bo pogoda miała być dobra. Na szlaku było dużo ludzi, ale i tak udało nam się znaleźć spokojne miejsce na obiad. Tata zrobił zdjęcia, a my szukaliśmy grzybów w lesie. "
    "Po południu zaczął wiać wiatr i musieliśmy wrócić do schroniska. Tam wypiliśmy gorącą herbatę i graliśmy w karty aż do wieczora, kiedy to wreszcie przestało padać.",
    "fi": "Viime kesänä me vietimme kaksi viikkoa mökillä järven rannalla. Joka aamu kävin uimassa ja isä keitti kahvia. Sää oli hyvä, joten söimme ulkona ja katselimme lintuja. Eräänä iltana näimme hirven, "
    "joka ui lahden yli. Se oli niin hieno näky, että kukaan ei sanonut mitään. Kun loma loppui, jo me kaikki toivoimme, että ensi kesä tulisi pian ja pääsisimme taas takaisin.",
    "ko": "어제 저녁에 우리 가족은 강가로 산책을 나갔다. 날씨가 맑고 바람도 시원해서 사람들이 많이 있었다. 동생은 자전거를 타고 나는 천천히 걸으며 사진을 찍었다. "
    "돌아오는 길에 작은 가게에서 따뜻한 빵을 사서 나누어 먹었다. 아버지는 어릴 때 이 강에서 고기를 잡던 이야기를 해 주셨다. 집에 와서 우리는 차를 마시며 내일 할 일을 이야기했다. 참 즐겁고 좋은 하루였고 다음 주에 또 가기로 했다.",
    "id": "Kemarin pagi saya dan adik pergi ke pasar di dekat rumah. Kami membeli sayur, ikan, dan buah untuk makan siang. Di sana ada penjual yang sudah lama kenal ayah kami. Ia memberi kami mangga dan "
    "bertanya tentang kabar keluarga. Setelah itu kami pulang lewat jalan kecil di tepi sawah. Hari itu cukup panas, tetapi kami senang karena bisa berjalan bersama dan bercerita tentang sekolah.",
    "zh": " ".join(
        f"第{n}天早上，我们沿着河边慢慢地走了很久，一边看船，一边谈论{x}的事情。" for n, x in enumerate("山水风云花鸟鱼虫春夏秋冬东西南北天地日月星辰江河湖海松竹梅兰菊桃李杏梨茶酒米面油盐酱醋琴棋书画诗歌词赋")
    ),
}
JUNK = {
    "numbers": " ".join(str(n * 7919 % 10007) for n in range(90)),
    "keywords": " ".join(f"{a}{b}" for a in ("wholesale", "discount", "replica", "watches", "handbags", "sunglasses") for b in ("outlet", "online", "store", "cheap", "shipping", "deals", "brand", "coupon", "promo")),
    "symbols": " ".join(f"$${n}%% word{n} ##" for n in range(40)),
}


def test_prose_of_any_language_is_kept(spark):
    rows = [(k, t) for k, t in {**PROSE, **JUNK}.items()]
    got = {r.name: (r.kept, r.base_failed, r.stop_word_share) for r in quality_verdicts(spark.createDataFrame(rows, "name string, text string")).collect()}
    assert {k for k, v in got.items() if v[0]} == set(PROSE), got


@pytest.mark.parametrize("seed", [1, 2, 3])
def test_sources_meet_their_targets_despite_dominant_documents(spark, seed):
    """Made-up sources of which one document holds a quarter, a half or nearly all."""
    r, rows = random.Random(seed), []
    for source, big in (("a", 700), ("b", 1500), ("c", 20_000), ("d", 0), (None, 300)):
        sizes = [r.randrange(1, 30) for _ in range(140)] + [big, big // 2]
        rows += [(len(rows) + i, source, "w " * n) for i, n in enumerate(sizes)]
    docs = spark.createDataFrame([*rows, (None, "a", None), (1, "d", "")], "doc_id long, source string, text string")
    found = mix_sources(docs.withColumn("origin", docs.source), seed=seed, keys=("origin",)).toPandas()
    assert (found.copies <= 3).all() and (found["taken"] == found["size"] * found.copies).all() and len(found) == len(rows) + 2
    for source, own in found.groupby("origin", dropna=False):
        if source != "c":  # one document is larger than all that c may take
            assert abs(own["taken"].sum() - own.target.iloc[0]) <= 30, source

"""Published TPC-H answers at scale factor 1: ordered rows per query, with comment columns blank."""

PUBLISHED_ANSWERS = {
    1: (
        "A|F|37734107.00|56586554400.73|53758257134.87|55909065222.83|25.52|38273.13|0.05|1478493",
        "N|F|991417.00|1487504710.38|1413082168.05|1469649223.19|25.52|38284.47|0.05|38854",
        "N|O|74476040.00|111701729697.74|106118230307.61|110367043872.50|25.50|38249.12|0.05|2920374",
        "R|F|37719753.00|56568041380.90|53741292684.60|55889619119.83|25.51|38250.85|0.05|1478870",
    ),
    3: (
        "2456423|406181.01|1995-03-05|0",
        "3459808|405838.70|1995-03-04|0",
        "492164|390324.06|1995-02-19|0",
        "1188320|384537.94|1995-03-09|0",
        "2435712|378673.06|1995-02-26|0",
        "4878020|378376.80|1995-03-12|0",
        "5521732|375153.92|1995-03-13|0",
        "2628192|373133.31|1995-02-22|0",
        "993600|371407.46|1995-03-05|0",
        "2300070|367371.15|1995-03-13|0",
    ),
    4: (
        "1-URGENT|10594",
        "2-HIGH|10476",
        "3-MEDIUM|10410",
        "4-NOT SPECIFIED|10556",
        "5-LOW|10487",
    ),
    5: (
        "INDONESIA|55502041.17",
        "VIETNAM|55295087.00",
        "CHINA|53724494.26",
        "INDIA|52035512.00",
        "JAPAN|45410175.70",
    ),
    6: ("123141078.23",),
    7: (
        "FRANCE|GERMANY|1995|54639732.73",
        "FRANCE|GERMANY|1996|54633083.31",
        "GERMANY|FRANCE|1995|52531746.67",
        "GERMANY|FRANCE|1996|52520549.02",
    ),
    8: (
        "1995|0.03",
        "1996|0.04",
    ),
    9: (
        "ALGERIA|1998|27136900.18",
        "ALGERIA|1997|48611833.50",
        "ALGERIA|1996|48285482.68",
        "ALGERIA|1995|44402273.60",
        "ALGERIA|1994|48694008.07",
        "ALGERIA|1993|46044207.78",
        "ALGERIA|1992|45636849.49",
        "ARGENTINA|1998|28341663.78",
        "ARGENTINA|1997|47143964.12",
        "ARGENTINA|1996|45255278.60",
        "ARGENTINA|1995|45631769.21",
        "ARGENTINA|1994|48268856.35",
        "ARGENTINA|1993|48605593.62",
        "ARGENTINA|1992|46654240.75",
        "BRAZIL|1998|26527736.40",
        "BRAZIL|1997|45640660.77",
        "BRAZIL|1996|45090647.16",
        "BRAZIL|1995|44015888.51",
        "BRAZIL|1994|44854218.89",
        "BRAZIL|1993|45766603.74",
        "BRAZIL|1992|45280216.80",
        "CANADA|1998|26828985.39",
        "CANADA|1997|44849954.32",
        "CANADA|1996|46307936.11",
        "CANADA|1995|47311993.04",
        "CANADA|1994|46691491.96",
        "CANADA|1993|46634791.11",
        "CANADA|1992|45873849.69",
        "CHINA|1998|27510180.17",
        "CHINA|1997|46123865.41",
        "CHINA|1996|49532807.06",
        "CHINA|1995|46734651.48",
        "CHINA|1994|46397896.61",
        "CHINA|1993|49634673.95",
        "CHINA|1992|46949457.64",
        "EGYPT|1998|28401491.80",
        "EGYPT|1997|47674857.68",
        "EGYPT|1996|47745727.55",
        "EGYPT|1995|45897160.68",
        "EGYPT|1994|47194895.23",
        "EGYPT|1993|49133627.65",
        "EGYPT|1992|47000574.50",
        "ETHIOPIA|1998|25135046.14",
        "ETHIOPIA|1997|43010596.08",
        "ETHIOPIA|1996|43636287.19",
        "ETHIOPIA|1995|43575757.33",
        "ETHIOPIA|1994|41597208.53",
        "ETHIOPIA|1993|42622804.16",
        "ETHIOPIA|1992|44385735.68",
        "FRANCE|1998|26210392.28",
        "FRANCE|1997|42392969.47",
        "FRANCE|1996|43306317.97",
        "FRANCE|1995|46377408.43",
        "FRANCE|1994|43447352.99",
        "FRANCE|1993|43729961.06",
        "FRANCE|1992|44052308.43",
        "GERMANY|1998|25991257.11",
        "GERMANY|1997|43968355.81",
        "GERMANY|1996|45882074.80",
        "GERMANY|1995|43314338.31",
        "GERMANY|1994|44616995.44",
        "GERMANY|1993|45126645.91",
        "GERMANY|1992|44361141.21",
        "INDIA|1998|29626417.24",
        "INDIA|1997|51386111.34",
        "INDIA|1996|47571018.51",
        "INDIA|1995|49344062.28",
        "INDIA|1994|50106952.43",
        "INDIA|1993|48112766.70",
        "INDIA|1992|47914303.12",
        "INDONESIA|1998|27734909.68",
        "INDONESIA|1997|44593812.99",
        "INDONESIA|1996|44746729.81",
        "INDONESIA|1995|45593622.70",
        "INDONESIA|1994|45988483.88",
        "INDONESIA|1993|46147963.79",
        "INDONESIA|1992|45185777.07",
        "IRAN|1998|26661608.93",
        "IRAN|1997|45019114.17",
        "IRAN|1996|45891397.10",
        "IRAN|1995|44414285.23",
        "IRAN|1994|43696360.48",
        "IRAN|1993|45362775.81",
        "IRAN|1992|43052338.41",
        "IRAQ|1998|31188498.19",
        "IRAQ|1997|48585307.52",
        "IRAQ|1996|50036593.84",
        "IRAQ|1995|48774801.73",
        "IRAQ|1994|48795847.23",
        "IRAQ|1993|47435691.51",
        "IRAQ|1992|47562355.66",
        "JAPAN|1998|24694102.17",
        "JAPAN|1997|42377052.35",
        "JAPAN|1996|40267778.91",
        "JAPAN|1995|40925317.47",
        "JAPAN|1994|41159518.31",
        "JAPAN|1993|39589074.28",
        "JAPAN|1992|39113493.91",
        "JORDAN|1998|23489867.79",
        "JORDAN|1997|41615962.66",
        "JORDAN|1996|41860855.47",
        "JORDAN|1995|39931672.09",
        "JORDAN|1994|40707555.46",
        "JORDAN|1993|39060405.47",
        "JORDAN|1992|41657604.27",
        "KENYA|1998|25566337.43",
        "KENYA|1997|43108847.90",
        "KENYA|1996|43482953.54",
        "KENYA|1995|42517988.98",
        "KENYA|1994|43612479.45",
        "KENYA|1993|42724038.76",
        "KENYA|1992|43217106.21",
        "MOROCCO|1998|24915496.88",
        "MOROCCO|1997|42698382.85",
        "MOROCCO|1996|42986113.50",
        "MOROCCO|1995|42316089.16",
        "MOROCCO|1994|43458604.60",
        "MOROCCO|1993|42672288.07",
        "MOROCCO|1992|42800781.64",
        "MOZAMBIQUE|1998|28279876.03",
        "MOZAMBIQUE|1997|51159216.23",
        "MOZAMBIQUE|1996|48072525.06",
        "MOZAMBIQUE|1995|48905200.60",
        "MOZAMBIQUE|1994|46092076.28",
        "MOZAMBIQUE|1993|48555926.27",
        "MOZAMBIQUE|1992|47809075.12",
        "PERU|1998|26713966.27",
        "PERU|1997|48324008.60",
        "PERU|1996|50310008.86",
        "PERU|1995|49647080.96",
        "PERU|1994|46420910.28",
        "PERU|1993|51536906.25",
        "PERU|1992|47711665.31",
        "ROMANIA|1998|27271993.10",
        "ROMANIA|1997|45063059.20",
        "ROMANIA|1996|47492335.03",
        "ROMANIA|1995|45710636.29",
        "ROMANIA|1994|46088041.11",
        "ROMANIA|1993|47515092.56",
        "ROMANIA|1992|44111439.80",
        "RUSSIA|1998|27935323.73",
        "RUSSIA|1997|48222347.29",
        "RUSSIA|1996|47553559.49",
        "RUSSIA|1995|46755990.10",
        "RUSSIA|1994|48000515.62",
        "RUSSIA|1993|48569624.51",
        "RUSSIA|1992|47672831.53",
        "SAUDI ARABIA|1998|27113516.84",
        "SAUDI ARABIA|1997|46690468.96",
        "SAUDI ARABIA|1996|47775782.67",
        "SAUDI ARABIA|1995|46657107.83",
        "SAUDI ARABIA|1994|48181672.81",
        "SAUDI ARABIA|1993|45692556.44",
        "SAUDI ARABIA|1992|48924913.27",
        "UNITED KINGDOM|1998|26366682.88",
        "UNITED KINGDOM|1997|44518130.19",
        "UNITED KINGDOM|1996|45539729.62",
        "UNITED KINGDOM|1995|46845879.34",
        "UNITED KINGDOM|1994|43081609.57",
        "UNITED KINGDOM|1993|44770146.76",
        "UNITED KINGDOM|1992|44123402.55",
        "UNITED STATES|1998|27826593.68",
        "UNITED STATES|1997|46638572.36",
        "UNITED STATES|1996|46688280.55",
        "UNITED STATES|1995|48951591.62",
        "UNITED STATES|1994|45099092.06",
        "UNITED STATES|1993|46181600.53",
        "UNITED STATES|1992|46168214.09",
        "VIETNAM|1998|27281931.00",
        "VIETNAM|1997|48735914.18",
        "VIETNAM|1996|47824595.90",
        "VIETNAM|1995|48235135.80",
        "VIETNAM|1994|47729256.33",
        "VIETNAM|1993|45352676.87",
        "VIETNAM|1992|47846355.65",
    ),
    10: (
        "57040|Customer#000057040|734235.25|632.87|JAPAN|Eioyzjf4pp|22-895-641-3466| ",
        "143347|Customer#000143347|721002.69|2557.47|EGYPT|1aReFYv,Kw4|14-742-935-3718| ",
        "60838|Customer#000060838|679127.31|2454.77|BRAZIL|64EaJ5vMAHWJlBOxJklpNc2RJiWE|12-913-494-9813| ",
        "101998|Customer#000101998|637029.57|3790.89|UNITED KINGDOM|01c9CILnNtfOQYmZj|33-593-865-6378| ",
        "125341|Customer#000125341|633508.09|4983.51|GERMANY|S29ODD6bceU8QSuuEJznkNaK|17-582-695-5962| ",
        "25501|Customer#000025501|620269.78|7725.04|ETHIOPIA|  W556MXuoiaYCCZamJI,Rn0B4ACUGdkQ8DZ|15-874-808-6793| ",
        "115831|Customer#000115831|596423.87|5098.10|FRANCE|rFeBbEEyk dl ne7zV5fDrmiq1oK09wV7pxqCgIc|16-715-386-3788| ",
        "84223|Customer#000084223|594998.02|528.65|UNITED KINGDOM|nAVZCs6BaWap rrM27N 2qBnzc5WBauxbA|33-442-824-8191| ",
        "54289|Customer#000054289|585603.39|5583.02|IRAN|vXCxoCsU0Bad5JQI ,oobkZ|20-834-292-4707| ",
        "39922|Customer#000039922|584878.11|7321.11|GERMANY|Zgy4s50l2GKN4pLDPBU8m342gIw6R|17-147-757-8036| ",
        "6226|Customer#000006226|576783.76|2230.09|UNITED KINGDOM|8gPu8,NPGkfyQQ0hcIYUGPIBWc,ybP5g,|33-657-701-3391| ",
        "922|Customer#000000922|576767.53|3869.25|GERMANY|Az9RFaut7NkPnc5zSD2PwHgVwr4jRzq|17-945-916-9648| ",
        "147946|Customer#000147946|576455.13|2030.13|ALGERIA|iANyZHjqhyy7Ajah0pTrYyhJ|10-886-956-3143| ",
        "115640|Customer#000115640|569341.19|6436.10|ARGENTINA|Vtgfia9qI 7EpHgecU1X|11-411-543-4901| ",
        "73606|Customer#000073606|568656.86|1785.67|JAPAN|xuR0Tro5yChDfOCrjkd2ol|22-437-653-6966| ",
        "110246|Customer#000110246|566842.98|7763.35|VIETNAM|7KzflgX MDOq7sOkI|31-943-426-9837| ",
        "142549|Customer#000142549|563537.24|5085.99|INDONESIA|ChqEoK43OysjdHbtKCp6dKqjNyvvi9|19-955-562-2398| ",
        "146149|Customer#000146149|557254.99|1791.55|ROMANIA|s87fvzFQpU|29-744-164-6487| ",
        "52528|Customer#000052528|556397.35|551.79|ARGENTINA|NFztyTOR10UOJ|11-208-192-3205| ",
        "23431|Customer#000023431|554269.54|3381.86|ROMANIA|HgiV0phqhaIa9aydNoIlb|29-915-458-2654| ",
    ),
    12: (
        "MAIL|6202|9324",
        "SHIP|6200|9262",
    ),
    14: ("16.38",),
    15: ("8449|Supplier#000008449|Wp34zim9qYFbVctdW|20-469-856-8873|1772627.21",),
    17: ("348406.02",),
    18: (
        "Customer#000128120|128120|4722021|1994-04-07|544089.09|323.00",
        "Customer#000144617|144617|3043270|1997-02-12|530604.44|317.00",
        "Customer#000013940|13940|2232932|1997-04-13|522720.61|304.00",
        "Customer#000066790|66790|2199712|1996-09-30|515531.82|327.00",
        "Customer#000046435|46435|4745607|1997-07-03|508047.99|309.00",
        "Customer#000015272|15272|3883783|1993-07-28|500241.33|302.00",
        "Customer#000146608|146608|3342468|1994-06-12|499794.58|303.00",
        "Customer#000096103|96103|5984582|1992-03-16|494398.79|312.00",
        "Customer#000024341|24341|1474818|1992-11-15|491348.26|302.00",
        "Customer#000137446|137446|5489475|1997-05-23|487763.25|311.00",
        "Customer#000107590|107590|4267751|1994-11-04|485141.38|301.00",
        "Customer#000050008|50008|2366755|1996-12-09|483891.26|302.00",
        "Customer#000015619|15619|3767271|1996-08-07|480083.96|318.00",
        "Customer#000077260|77260|1436544|1992-09-12|479499.43|307.00",
        "Customer#000109379|109379|5746311|1996-10-10|478064.11|302.00",
        "Customer#000054602|54602|5832321|1997-02-09|471220.08|307.00",
        "Customer#000105995|105995|2096705|1994-07-03|469692.58|307.00",
        "Customer#000148885|148885|2942469|1992-05-31|469630.44|313.00",
        "Customer#000114586|114586|551136|1993-05-19|469605.59|308.00",
        "Customer#000105260|105260|5296167|1996-09-06|469360.57|303.00",
        "Customer#000147197|147197|1263015|1997-02-02|467149.67|320.00",
        "Customer#000064483|64483|2745894|1996-07-04|466991.35|304.00",
        "Customer#000136573|136573|2761378|1996-05-31|461282.73|301.00",
        "Customer#000016384|16384|502886|1994-04-12|458378.92|312.00",
        "Customer#000117919|117919|2869152|1996-06-20|456815.92|317.00",
        "Customer#000012251|12251|735366|1993-11-24|455107.26|309.00",
        "Customer#000120098|120098|1971680|1995-06-14|453451.23|308.00",
        "Customer#000066098|66098|5007490|1992-08-07|453436.16|304.00",
        "Customer#000117076|117076|4290656|1997-02-05|449545.85|301.00",
        "Customer#000129379|129379|4720454|1997-06-07|448665.79|303.00",
        "Customer#000126865|126865|4702759|1994-11-07|447606.65|320.00",
        "Customer#000088876|88876|983201|1993-12-30|446717.46|304.00",
        "Customer#000036619|36619|4806726|1995-01-17|446704.09|328.00",
        "Customer#000141823|141823|2806245|1996-12-29|446269.12|310.00",
        "Customer#000053029|53029|2662214|1993-08-13|446144.49|302.00",
        "Customer#000018188|18188|3037414|1995-01-25|443807.22|308.00",
        "Customer#000066533|66533|29158|1995-10-21|443576.50|305.00",
        "Customer#000037729|37729|4134341|1995-06-29|441082.97|309.00",
        "Customer#000003566|3566|2329187|1998-01-04|439803.36|304.00",
        "Customer#000045538|45538|4527553|1994-05-22|436275.31|305.00",
        "Customer#000081581|81581|4739650|1995-11-04|435405.90|305.00",
        "Customer#000119989|119989|1544643|1997-09-20|434568.25|320.00",
        "Customer#000003680|3680|3861123|1998-07-03|433525.97|301.00",
        "Customer#000113131|113131|967334|1995-12-15|432957.75|301.00",
        "Customer#000141098|141098|565574|1995-09-24|430986.69|301.00",
        "Customer#000093392|93392|5200102|1997-01-22|425487.51|304.00",
        "Customer#000015631|15631|1845057|1994-05-12|419879.59|302.00",
        "Customer#000112987|112987|4439686|1996-09-17|418161.49|305.00",
        "Customer#000012599|12599|4259524|1998-02-12|415200.61|304.00",
        "Customer#000105410|105410|4478371|1996-03-05|412754.51|302.00",
        "Customer#000149842|149842|5156581|1994-05-30|411329.35|302.00",
        "Customer#000010129|10129|5849444|1994-03-21|409129.85|309.00",
        "Customer#000069904|69904|1742403|1996-10-19|408513.00|305.00",
        "Customer#000017746|17746|6882|1997-04-09|408446.93|303.00",
        "Customer#000013072|13072|1481925|1998-03-15|399195.47|301.00",
        "Customer#000082441|82441|857959|1994-02-07|382579.74|305.00",
        "Customer#000088703|88703|2995076|1994-01-30|363812.12|302.00",
    ),
    19: ("3083843.06",),
    21: (
        "Supplier#000002829|20",
        "Supplier#000005808|18",
        "Supplier#000000262|17",
        "Supplier#000000496|17",
        "Supplier#000002160|17",
        "Supplier#000002301|17",
        "Supplier#000002540|17",
        "Supplier#000003063|17",
        "Supplier#000005178|17",
        "Supplier#000008331|17",
        "Supplier#000002005|16",
        "Supplier#000002095|16",
        "Supplier#000005799|16",
        "Supplier#000005842|16",
        "Supplier#000006450|16",
        "Supplier#000006939|16",
        "Supplier#000009200|16",
        "Supplier#000009727|16",
        "Supplier#000000486|15",
        "Supplier#000000565|15",
        "Supplier#000001046|15",
        "Supplier#000001047|15",
        "Supplier#000001161|15",
        "Supplier#000001336|15",
        "Supplier#000001435|15",
        "Supplier#000003075|15",
        "Supplier#000003335|15",
        "Supplier#000005649|15",
        "Supplier#000006027|15",
        "Supplier#000006795|15",
        "Supplier#000006800|15",
        "Supplier#000006824|15",
        "Supplier#000007131|15",
        "Supplier#000007382|15",
        "Supplier#000008913|15",
        "Supplier#000009787|15",
        "Supplier#000000633|14",
        "Supplier#000001960|14",
        "Supplier#000002323|14",
        "Supplier#000002490|14",
        "Supplier#000002993|14",
        "Supplier#000003101|14",
        "Supplier#000004489|14",
        "Supplier#000005435|14",
        "Supplier#000005583|14",
        "Supplier#000005774|14",
        "Supplier#000007579|14",
        "Supplier#000008180|14",
        "Supplier#000008695|14",
        "Supplier#000009224|14",
        "Supplier#000000357|13",
        "Supplier#000000436|13",
        "Supplier#000000610|13",
        "Supplier#000000788|13",
        "Supplier#000000889|13",
        "Supplier#000001062|13",
        "Supplier#000001498|13",
        "Supplier#000002056|13",
        "Supplier#000002312|13",
        "Supplier#000002344|13",
        "Supplier#000002596|13",
        "Supplier#000002615|13",
        "Supplier#000002978|13",
        "Supplier#000003048|13",
        "Supplier#000003234|13",
        "Supplier#000003727|13",
        "Supplier#000003806|13",
        "Supplier#000004472|13",
        "Supplier#000005236|13",
        "Supplier#000005906|13",
        "Supplier#000006241|13",
        "Supplier#000006326|13",
        "Supplier#000006384|13",
        "Supplier#000006394|13",
        "Supplier#000006624|13",
        "Supplier#000006629|13",
        "Supplier#000006682|13",
        "Supplier#000006737|13",
        "Supplier#000006825|13",
        "Supplier#000007021|13",
        "Supplier#000007417|13",
        "Supplier#000007497|13",
        "Supplier#000007602|13",
        "Supplier#000008134|13",
        "Supplier#000008234|13",
        "Supplier#000009435|13",
        "Supplier#000009436|13",
        "Supplier#000009564|13",
        "Supplier#000009896|13",
        "Supplier#000000379|12",
        "Supplier#000000673|12",
        "Supplier#000000762|12",
        "Supplier#000000811|12",
        "Supplier#000000821|12",
        "Supplier#000001337|12",
        "Supplier#000001916|12",
        "Supplier#000001925|12",
        "Supplier#000002039|12",
        "Supplier#000002357|12",
        "Supplier#000002483|12",
    ),
    22: (
        "13|888|6737713.99",
        "17|861|6460573.72",
        "18|964|7236687.40",
        "23|892|6701457.95",
        "29|948|7158866.63",
        "30|909|6808436.13",
        "31|922|6806670.18",
    ),
}

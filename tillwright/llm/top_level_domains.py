"""Top-level domains made of ASCII letters, from the Public Suffix List as shipped with OpenJDK 17.0.19."""

# TLDs that are also common English words.
COMMON_WORD_TLDS = frozenset("""
    able academy accountant accountants actor ad ads adult agency am analytics apartments app apple army art as
    associates at attorney auction audible audio author auto autos ax baby band bank bar barefoot bargains baseball
    basketball be beats beauty beer best bet bible bid bike bingo black blockbuster blog blue boats bond boo book
    booking bot boutique box broker brother build builders business buy buzz by cab cafe call camera camp capital car
    caravan cards care career careers cars case cash casino cat catering catholic center channel charity chase chat
    cheap christmas church circle citadel city claims cleaning click clinic clothing cloud club coach codes coffee
    college community company compare computer condos construction consulting contact contractors cooking cool country
    coupon coupons courses credit cricket crown cruise cruises dad dance data date dating day deal dealer deals degree
    delivery delta democrat dental dentist design diamonds diet digital direct directory discount discover dish do
    doctor dog domains dot download drive earth eat education email energy engineer engineering enterprises equipment
    estate events exchange expert exposed express fail faith family fan fans farm farmers fashion fast feedback fidelity
    film final finance financial fire fish fishing fit fitness flights florist flowers fly food football forum
    foundation fox free frontier fun fund furniture gallery game games gap garden gay gift gifts gives giving glass
    global gold golf got graphics gratis green gripe grocery group guide guitars guru hair hangout health healthcare
    help here hockey holdings holiday homes horse hospital host hosting hot hotels house how ice in industries ink
    institute insurance insure international investments is it jewelry jobs jot joy kids kitchen land law lawyer lease
    legal life lifestyle lighting like limited limo link live living loan loans locker locus love luxury makeup man
    management map market marketing markets me media meet meme memorial men menu mini mint mobile mom money monster
    mortgage motorcycles movie museum music my name navy network new news next ninja no now observer office one onion
    online open orange organic origins page partners parts party pay pet pharmacy phone photo photography photos
    pictures pin ping pink pioneer pizza place play plumbing plus poker porn post press prime pro productions
    progressive properties property protection pub quest racing radio read recipes red rehab reliance rent rentals
    repair report republican rest restaurant review reviews rich rip rocks rodeo room rugby run safe safety sale salon
    save scholarships school science search seat secure security seek select services seven sew sex sexy sharp shell
    shoes shop shopping show silk singles site ski skin sky sling smart smile so soccer social software solar solutions
    song soy spa space sport spot staples star storage store stream studio study style sucks supplies supply support
    surf surgery systems tab talk target tattoo tax taxi team technology tennis theater theatre tickets tips tires to
    today tools top total tours town toys trade trading training travel travelers trust tube tunes university us
    vacations ventures vet video villas vision vote voting voyage watch watches weather webcam website wed wedding win
    windows wine winners work works world wow yachts yoga you zero zip zone
    """.split())
TOP_LEVEL_DOMAINS = COMMON_WORD_TLDS | frozenset("""
    aaa aarp abb abbott abbvie abc abogado abudhabi ac accenture aco ae aeg aero aetna af afl africa ag agakhan ai aig
    airbus airforce airtel akdn al alibaba alipay allfinanz allstate ally alsace alstom amazon americanexpress
    americanfamily amex amfam amica amsterdam android anquan anz ao aol aq aquarelle ar arab aramco archi arpa arte asda
    asia athleta au audi auspost aw aws axa az azure ba baidu banamex barcelona barclaycard barclays bauhaus bayern bb
    bbc bbt bbva bcg bcn bd bentley berlin bestbuy bf bg bh bharti bi bing bio biz bj blackfriday bloomberg bm bms bmw
    bn bnpparibas bo boehringer bofa bom bosch bostik boston br bradesco bridgestone broadway brussels bs bt bv bw bz
    bzh ca cal calvinklein cam canon capetown capitalone casa cba cbn cbre cc cd ceo cern cf cfa cfd cg ch chanel
    chintai chrome ci cipriani cisco citi citic ck cl clinique clubmed cm cn co cologne com commbank comsec coop corsica
    cpa cr creditcard creditunion crs cu cuisinella cv cw cx cy cymru cyou cz dabur datsun dclk dds de dell deloitte
    desi dev dhl diy dj dk dm dnp docs dtv dubai dunlop dupont durban dvag dvr dz ec eco edeka edu ee eg emerck epson er
    ericsson erni es esq et eu eurovision eus extraspace fage fairwinds fedex ferrari ferrero fi fido firestone firmdale
    fj fk flickr flir fm fo foo ford forex forsale fr fresenius frl frogans ftr fujitsu futbol fyi ga gal gallo gallup
    gb gbiz gd gdn ge gea gent genting george gf gg ggee gh gi gl gle globo gm gmail gmbh gmo gmx gn godaddy goldpoint
    goo goodyear goog google gop gov gp gq gr grainger gs gt gu gucci guge gw gy hamburg haus hbo hdfc hdfcbank helsinki
    hermes hiphop hisamitsu hitachi hiv hk hkt hm hn homedepot homegoods homesense honda hotmail hr hsbc ht hu hughes
    hyatt hyundai ibm icbc icu id ie ieee ifm ikano il im imamat imdb immo immobilien inc infiniti info ing int intuit
    io ipiranga iq ir irish ismaili ist istanbul itau itv jaguar java jcb je jeep jetzt jio jll jm jmp jnj jo joburg jp
    jpmorgan jprs juegos juniper kaufen kddi ke kerryhotels kerrylogistics kerryproperties kfh kg kh ki kia kim kindle
    kiwi km kn koeln komatsu kosher kp kpmg kpn kr krd kred kuokgroup kw ky kyoto kz la lacaixa lamborghini lamer
    lancaster landrover lanxess lasalle lat latino latrobe lb lc lds leclerc lefrak lego lexus lgbt li lidl
    lifeinsurance lilly lincoln lipsy lk llc llp lol london lotte lotto lpl lplfinancial lr ls lt ltd ltda lu lundbeck
    luxe lv ly ma madrid maif maison mango marriott marshalls mattel mba mc mckinsey md med melbourne merckmsd mg mh
    miami microsoft mil mit mitsubishi mk ml mlb mls mm mma mn mo mobi moda moe moi monash mormon moscow moto mov mp mq
    mr ms msd mt mtn mtr mu mv mw mx mz na nab nagoya natura nba nc ne nec net netbank netflix neustar nextdirect nexus
    nf nfl ng ngo nhk ni nico nike nikon nissan nissay nl nokia norton nowruz nowtv np nr nra nrw ntt nu nyc nz obi
    okinawa olayan olayangroup ollo om omega ong onl ooo oracle org osaka otsuka ott ovh pa panasonic paris pars pccw pe
    pf pfizer pg ph phd philips physio pics pictet pid pk pl playstation pm pn pnc pohl politie pr pramerica praxi prod
    prof promo pru prudential ps pt pw pwc py qa qpon quebec re realestate realtor realty redstone redumbrella reise
    reisen reit ren rexroth richardli ricoh ril rio ro rogers rs rsvp ru ruhr rw rwe ryukyu sa saarland sakura samsclub
    samsung sandvik sandvikcoromant sanofi sap sarl sas saxo sb sbi sbs sc scb schaeffler schmidt schule schwarz scot sd
    se sener sfr sg sh shangrila shaw shia shiksha shouji si sina sj sk skype sl sm sn sncf softbank sohu sony sr srl ss
    st stada statebank statefarm stc stcgroup stockholm su suzuki sv swatch swiss sx sy sydney sz taipei taobao
    tatamotors tatar tc tci td tdk tech tel temasek teva tf tg th thd tiaa tienda tirol tj tjmaxx tjx tk tkmaxx tl tm
    tmall tn tokyo toray toshiba toyota tr travelersinsurance trv tt tui tushu tv tvs tw tz ua ubank ubs ug uk unicom
    uno uol ups uy uz va vana vanguard vc ve vegas verisign versicherung vg vi viajes vig viking vin vip virgin visa
    viva vivo vlaanderen vn vodka volvo voto vu wales walmart walter wang wanggou weatherchannel weber weibo weir wf
    whoswho wien wiki williamhill wme wolterskluwer woodside ws wtc wtf xbox xerox xihuan xin xxx xyz yahoo yamaxun
    yandex ye yodobashi yokohama youtube yt yun za zappos zara zm zuerich zw
    """.split())

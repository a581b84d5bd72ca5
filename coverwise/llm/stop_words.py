"""Frequent function words, which make up a large part of running text."""

# English, German, French, Spanish, Italian, Portuguese, Catalan, Romanian, Dutch, Swedish, Danish and Norwegian, Finnish, Polish, Czech and
# Slovak, South Slavic, Hungarian, Turkish, Indonesian and Malay, Vietnamese, Russian, Ukrainian, Bulgarian, Greek, Arabic; in this order.
STOP_WORDS = frozenset("""
a about after again all also am an and any are as at be because been before being between both but by can could d did do does down during
each either ever every few for from further get had has have he her here him his how however i if in into is it its just ll many may me
might more most much must my never no nor not now of off on once one only or other our out over own re s same she should since so some still
such t than that the their them then there these they this those through to too two under until up upon us ve very was we were what when
where whether which while who whom whose why will with within without would yet you your
ab aber alle allem allen aller alles als also am an ander andere anderen anderer auch auf aus bei beide beim bereits bin bis da dabei
dadurch dafür damit dann daran darauf daraus darüber das dass dazu dein dem den denn der deren des dessen die dies diese diesem diesen
dieser dieses doch dort du durch ein eine einem einen einer eines er erst es etwa etwas für gegen gibt habe haben hat hatte hatten hier hin
hinter ich ihm ihn ihnen ihr ihre ihrem ihren ihrer im immer in ins ist ja je jede jedem jeden jeder jedes jedoch kann kein keine keinen
keiner konnte können machen man mehr mein mich mir mit muss müssen nach nachdem neben nicht nichts noch nun nur ob obwohl oder ohne schon
sehr sein seine seinem seinen seiner seit selbst sich sie sind so soll sollen sollte sondern sonst um und uns unser unter viel viele vom von
vor war waren was weil weiter welche welcher wenn wer werde werden wie wieder will wir wird wo wollen wurde wurden während würde zu zum zur
zwar zwei zwischen über
a afin ai ainsi alors après as au aucun aucune aussi autre autres aux avait avant avec avoir beaucoup bien c ce cela celle celles celui
cependant ces cet cette ceux chaque chez comme d dans de depuis des deux donc dont du elle elles en encore entre es est et eu eux faire fait
faut il ils j je jusqu jusque l la le les leur leurs lors lorsque lui m ma mais me mes moi moins mon même n ne ni non nos notre nous on ont
ou où par parce pas pendant peu peut peuvent plus pour pourquoi puis qu quand que quel quelle quelles quelque quelques quels qui quoi s sa
sans se selon sera ses si soit son sont sous sur t ta tandis te tes toi ton tous tout toute toutes très tu un une vers vos votre vous y
étaient était été être
a además al algo algunas algunos ante antes aquel así aunque aún bajo bien cada casi como con contra cual cuales cuando de del desde después
donde dos durante e el ella ellas ellos en entre era eran es esa esas ese eso esos esta estaba estar estas este esto estos está están fue
fueron ha había habían hace hacia han hasta hay la las le les lo los me menos mi mientras mis misma mismo mucho muchos muy más nada ni no
nos nosotros o os otra otras otro otros para pero poco por porque puede pueden pues que quien quienes qué se sea según ser si sido siempre
sin sino sobre son su sus sí también tan tanto te tenía tiene tienen toda todas todo todos tras tu tus u un una unas uno unos usted y ya yo
él
a ad agli ai al alla alle allo altri altro anche ancora aveva avevano c che chi ci ciò come con contro cui d da dagli dai dal dalla dalle
dallo degli dei del dell della delle dello di dopo dove due e ed era erano essere fa fino fra fu furono già gli ha hanno ho i il in io l la
le lei li lo loro lui ma mentre mi mia mio molti molto ne negli nei nel nell nella nelle nello no noi non nostro nè né o ogni oltre per
perché però più poi prima può quale quali quando quanto quella quelle quelli quello questa queste questi questo qui s sarà se sempre senza
si sia sono sopra sotto stata stati stato su sua sue sugli sui sul sull sulla sulle suo suoi tra tutta tutte tutti tutto un una uno vi è
a ao aos apenas as assim até bem cada com como contra da das de depois desde dessa desse desta deste do dois dos durante e ela elas ele eles
em entre era eram essa essas esse esses esta estas este estes está estão eu foi foram há isso isto já lhe mais mas me mesmo meu minha muito
muitos na nas nem no nos num numa não nós o onde os ou outra outras outro outros para pela pelas pelo pelos pode por porque quando que quem
se seja sem sempre ser será seu seus sob sobre sua suas são só também tem tinha toda todas todo todos têm um uma você à às é
a així això al als altres amb aquest aquesta aquestes com d de del dels des doncs el els en entre era està et fins ha han hi i ja l la les
li llur lo molt més ni no o on pel pels per però poc quan que qui s sense ser seu seva si sobre són també tot tots un una unes uns va van és
a această acest aceste acestea acestui al ale am ar are au c ca cand care ce cea cei cel cele cu cum când că d da dacă dar de decât deși din
după e ea ei el era este eu fi fie fost fără i l la le lor lui mai mult n ne nici nu o or ori pe pentru prin până s sa sau se si sub sunt să
său te toate tot tu un unde unei unor unui va vor îi îl în într între și
aan al alle als altijd andere ben bij daar dan dat de deze die dit doch doen door dus een en er ge geen haar had hadden heb hebben heeft hem
het hier hij hoe hun ik in is ja je kan kon kunnen maar maken me meer men met mij mijn moet na naar niet niets nog nu of om omdat onder ons
ook op over reeds te tegen tijdens toch toen tot tussen u uit uw van veel voor waar want waren was wat we wel werd werden wie wij wil worden
wordt ze zei zelf zich zij zijn zo zonder zou zullen
all alla allt andra att av bara blev bli blir de dem den denna deras dess det detta dig din där då efter ej eller en er ett från få får för
genom ha hade han hans har henne hennes hon honom hur här i icke in ingen inom inte jag ju kan kom kunde man med mellan men mer mig min mot
mycket ni nu när något några och också om oss på samma sedan sig sin sina sitt ska skulle som så till under upp ur ut utan vad var vara
varit vi vid vilka vilken vill än är åt
af alle alt andre at av begge ble blev bli blir blive bliver da de deg dem den denne der deres det dets dette dig din disse du efter eller
en end er et etter for fra få får før hadde ham han hans har havde have hende hennes her hos hun hva hvad hver hvis hvor hvordan i ikke ind
ingen inn ja jeg jo kan kunne man mange med meg meget mellem mellom men mer mere mig min mod mot må ned noe noen noget nogle nu nå når og
også om op opp os oss over på sammen seg selv ser sig sin sine sitt skal skulle slik som så til ud under ut uten var ved vi vil ville være
vært
ei eivät eli en ennen että he heidän hyvin hän hänen häntä ja jo joissa joita joka jos jossa jota jotka jälkeen kaikki kanssa kuin kuitenkin
kun me mikä mitä mukaan mutta muun muut myös ne niiden niin niitä nyt ole oli olivat olla olleet ollut on ovat se sekä sen siellä siinä
sillä sitä tai tämä tämän tässä tätä vaan vain voi vuonna
a aby ale ani bardzo bez bo być był była było były będzie choć ci co czy czyli dla do gdy gdzie go i ich ile im inne innych ja jak jako je
jednak jednej jego jej jest jeszcze jeśli już każdy kiedy która które którego której który których którzy lub ma mają mi między może można
mu na nad nawet nich nie niej nim o od oraz po pod poza przed przez przy raz również się sobie swoje są ta tak także tam te tego tej ten też
to tu tych tylko tym w we więc wszystkie wszystko z za ze został została że
a aby aj ako ale ani až bez bol bola boli bolo by byl byla byli bylo byť být co což do ho i ich jak jako je jeho jej jejich její jen ještě
již jsem jsou já k kde kdy když keď která které který kteří ktorá ktoré ktorý ku mezi mi mu my má na nad nebo nejsou není než ně o od po pod
podle pokud pre pro protože před při s sa se si som své svůj sú ta tak také takže tato te tedy tento to toho tom tu ty u už v ve vo však
všechny z za ze či že
a ako ali bi bila bili bilo bio biti da do dok ga i ih ili im iz ja je jer još k kada kako kao koja koje koji kojih koju kot li me među na
nad nakon ne nego ni nije njegov o od on ona oni ovaj pa po pod pre prema pri prije s sa samo se so su svi ta tako te ter to u uz v već več
z za šta što že
a abban ahol aki akik amely amelyek ami amikor annak arra az azok azonban azt azért be belül csak de e egy egyik el ennek ez ezek ezt ezért
fel fog ha hanem hiszen hogy igen illetve is itt jó kell ki közben között közül le legyen lehet lesz lett maga majd meg mely mert mi mind
minden mint mintha most már más nagy nagyon ne nem nincs néhány nélkül olyan ott pedig s saját sem sok során szerint szinte számára tehát
több utolsó után vagy vagyok való van vannak volna volt voltak által általában és így össze úgy ő ők
ama ancak arasında aynı az bazı ben bile bir biri biz bu buna bunlar bunu bunun da daha de değil diye diğer en fakat gibi göre hem hep her
ile ilgili ise için içinde kadar karşı ki kim mi mu mı ne neden o olan olarak oldu olduğu olduğunu olmak olur on ona onlar onu onun sadece
siz son sonra tarafından tüm var ve veya ya yani yer yok çok çünkü önce üzerinde şey şu
ada adalah akan anda antara apa atas atau bagi bahwa banyak beberapa belum bisa boleh dalam dan dapat dari daripada dengan di dia hanya
harus hingga ia ini itu jika juga kami karena kepada kerana ketika kita lagi lain lebih maka masih mereka merupakan namun oleh orang pada
para saat saja sama sampai sangat satu saya sebagai sebuah secara sedang sehingga sejak seperti serta setelah suatu sudah tahun tak telah
tersebut tetapi tidak untuk yang
bị bởi cho chỉ các cái còn có cùng cũng của do gì hay hoặc hơn khi không là làm lên lại mà mỗi một nhiều như nhưng những này nên nếu phải
qua ra rất rằng sau sẽ số sự theo thì trong trên trước tại từ việc và vào vì vẫn về với đang đây đã đó được đến đều để ở
а без был была были было быть в вам вас весь во вот все всего всех вы где да даже для до его ее если есть еще ещё её же за здесь и из или им
их к как ко когда которая которого которой которые который которых кто ли либо между меня мне может можно мы на над надо нас не него нее ней
нет ни них но ну о об однако он она они оно от очень по под после при с сам свои свой себя со так также такой там то того тоже только том
тот ты у уже хотя чего чем что чтобы эта эти это этого этой этом этот я
а або але б без би був була були було бути в вже ви вона вони воно все всі від він де для до з за зі й його коли крім ми може між на навіть
не нею ну ні о от по при про під після саме свій себе та так також там те ти тим то того тому тільки у уже хоча це цей цього ця ці час через
чи що щоб я як яка який якщо які є і із їх її
а ако беше би бил била били в ви все във га го да до докато други е един една едно за защото и из или им има как като когато което които
който която към ли между ми много може на над най не него ни но ня о обаче от по под през при с са само се си след според със същ та тази
така там те тези то това този той тя че ще я
ένα έναν ένας έχει έχουν ή ήταν αλλά αν αντί από αυτά αυτές αυτή αυτοί αυτού αυτό αυτός για δεν δύο εάν είναι είχε ενώ η θα κάθε και κατά
μέχρι μία μας με μετά μη μια μου μόνο να ο οι ου πιο πολύ που πριν προς πως σας σε στα στη στην στις στο στον στου στους τα τη την της τι
τις το τον του τους των ως όμως όπου όπως όσο όταν ότι
أن أنه أو أي إذا إلا إلى إن التي الذي الذين الى ان انه او بعد بعض به بها بين تم ثم حتى حيث خلال ذلك على عليه عن عند غير في فيه فيها قبل قد
كان كانت كل كما لا لم له لها ما مع من منذ منها هذا هذه هو هي و وقد وكان ولا ولم وهو وهي
""".split())

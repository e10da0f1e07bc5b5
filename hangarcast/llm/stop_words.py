"""Common stop words. The stop word ratio distinguishes prose from lists, menus and keywords."""

ENGLISH = (
    "a about an and are as at be been but by can for from had has have he her his i if in is it its not of on or our "
    "she so that the their there they this to was we were when which who will with would you"
)
FRENCH = "à au aux avec ce dans de des du elle en est et il la le les mais ne nous ou par pas pour que qui se sur un une"
GERMAN = (
    "als am an auch auf aus bei das dass dem den der des die ein eine er es für hat im in ist mit nach nicht sich sie "
    "sind und von wird zu"
)
SPANISH = "a al como con de del el en es la las lo los más no o para pero por que se su un una y"

STOP_WORDS = frozenset(f"{ENGLISH} {FRENCH} {GERMAN} {SPANISH}".split())

"""A small labelled table of personal data in text, to train the tagger on.

Every address, number and name in it is made up. Personal data stands in ``{kind|text}``; lines
without it show numbers that are none. A # stands for any digit: such a line shows a format, and
is used a few times with other digits.
"""

from __future__ import annotations

import random
import re

#: How often a line with # is used.
COPIES = 3

LABELLED = """\
write to {email|anna.berg@example.com} or call later
mail {email|j_smith42@mail.example.org}, please
contact:{email|sales+eu@shop-one.example.net}.
her address is {email|k.lee@example.co.uk} since May
<{email|bob99@example.com}> wrote on Monday
call {phone|+1 (415) 555-0132} today
call {phone|+1 (743) 555-3824} or write
tel. {phone|+44 20 7946 0958}, ask for Ann
tel {phone|+49 30 5550 1234} in the morning
phone: {phone|+1-202-555-0147}.
my number is {phone|+33 1 55 50 01 99} now
reach me at {phone|(415) 555-0132} after six
or at {phone|(212) 555-0188}, extension 7
desk {phone|(646) 555-0110} is open
server {ip|192.168.10.24} is down
from {ip|10.0.0.7} to {ip|172.16.254.1}
host {ip|203.0.113.95}, port 8080
blocked {ip|198.51.100.201} twice
card {card|4111111111111111} was charged
card {card|5500 0055 5555 5559} has expired
paid with {card|4012-8888-8888-1881}, thanks
charge {card|378282246310005} for it
use {card|6011111111111117} or {card|4222222222222}
number {card|4000 0566 5566 5556} is new
version 2.0.1 came out in 2024
version 10.4 and 3.2.1.7.9 follow
on 2024-05-17 at 12:30:45 sharp
between 17.05.2024 and 21.06.2024 it rained
order 1234567890123456 was sent
order 9876543210987654 came back
id 4111111111111112 is not valid
room 12, floor 3, house 221
it costs 1,299.00 or 15 % less
pages 100-150 and 200-230 of 512
chapter 4.2.1 on page 77
token 1eb9c654e721b4f812088970e66a ends here
ratio 3:2 and 16:9 screens
in 1999, 2000 and 2001 sales rose
section (12) and part (345) apply
the sum of 555-12 and 20 (15) is odd
score 3-1 after 90 minutes
isbn 978-3-16-148410-0 is a book
a @ b and c@d are no addresses
user @anna_b said 5 things
call {phone|###.###.####} before noon
my phone is {phone|2##.###.####}, thanks
phone {phone|##########} or come by
call me on {phone|6#########} tonight
mobile {phone|07### ######} is best
tel {phone|0## #### ####} in London
ring {phone|0### #### ####} for help
telephone {phone|0#### ######}, office hours
fax {phone|0##-#######} works too
reach us at {phone|1-###-###-####} for free
hotline {phone|1-8##-###-####} is open
text {phone|###-###-####} to join
mobile: {phone|### ### ####}.
cell {phone|##########}, any time
whatsapp {phone|### ### ## ##} only
card {card|4012.8888.8888.1881} was used
pay by {card|3782.822463.10005} please
serial ########## is printed below
serial number ###-###-#### on the back
serial no ## #### #### of the device
part number ###.###.#### is in stock
order ########## was shipped
invoice ### ### #### is due
ticket 0## #### #### was closed
account ########## has no funds
reference 0### #### #### in the letter
tracking 1-###-###-#### not found
model ####.###.### was sold ########## times
values ### ### #### in the table
about ########## people and ######### cars
the code ########## ends here
timestamp 1######### in the log
at 0.######## and 1.####### of it
population ### ### ### in ####
"""

_SPAN = re.compile(r"\{(\w+)\|([^}]*)\}")


def labelled_lines(table: str = LABELLED) -> list[tuple[str, list[tuple[str, int, int]]]]:
    """(text, [(kind, start, end)]) of each line."""
    out, digits = [], random.Random(7)
    for line in (x for x in table.splitlines() for _ in range(COPIES if "#" in x else 1)):
        line = re.sub("#", lambda _: str(digits.randint(0, 9)), line)
        text, spans, at = "", [], 0
        for m in _SPAN.finditer(line):
            text += line[at:m.start()]
            spans.append((m[1], len(text), len(text) + len(m[2])))
            text += m[2]
            at = m.end()
        out.append((text + line[at:], spans))
    return out

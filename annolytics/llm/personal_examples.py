"""Labelled lines that the personal-data model is trained on; all names and numbers are made up."""

# [phone ...] and [number ...] (identity numbers) mark what is to be found.
EXAMPLES = """
Call me at [phone (312) 555-0147] after nine
phone: [phone 312-555-0188]
our office number is [phone 0171 555 0162] every day
Tel. [phone (030) 555 0199] for orders
Tel [phone 030/5550123] today
Téléphone [phone 01 55 50 14 72] le matin
appelez le [phone 06 55 50 18 23] demain
Llame al [phone 91 555 01 43] hoy
teléfono [phone 915 550 184] de casa
mobile [phone 555-0135] or write
reach her on [phone (217) 555-0110] at home
or dial [phone 555.0176] instead
Fax [phone (212) 555.0139] only
contact [phone 217.555.0164] with questions
ring [phone 020 5550 1187] before noon
the and [phone (845) 555-0102] of the
with that [phone 408-555-0155] in on
SSN [number 078-05-1120] on file
her social security number is [number 219-09-9999] as stated
id number [number 457-55-5462] was used
the [number 123-45-6789] of that
insurance no. [number 987-65-4320] ends
It happened on 2024-05-17 at noon
from 12/05/2023 to 14/06/2023 we
at 10:30 or 22:15 each day
the price is 1,299.00 in total
costs 15.50 or 16 per piece
version 3.4.1 of the tool
in 1998 and 2004 they won
chapter 12 page 204 line 7
between 1914-1918 and later
about 250 people and 30 dogs
room 101 on floor 3
sha 9f86d081884c7d65 of the file
order 0997523947200283 was sent
token = 5ccb6c83baf41e1e339fcaa4 here
at 97.51.17.173 the server
see 10.0.0.1 port 8080 there
with 100 200 300 400 in rows
table 12 34 56 78 90 12 values
rows 3 5 8 13 21 34 of it
score 3-2 after 90 minutes
pages 120-135 of volume 4
size 1024x768 at 60 Hz
step 1. open 2. close
about 5% of 12000 cases
the 4111111111111111 and of
with 6011 0009 9013 9424 paid
room (12) and note (3)
1234567890 in the
a 20-year plan with 3-4 steps
on 17-05-2024 they met
19-05-24 was a Sunday
ISBN 978-3-16-148410-0 in print
"""

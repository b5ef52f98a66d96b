"""Small synthetic CSV input files for the tests."""

HEADER = "Complaint ID,Date received,Product,Company,Submitted via,Consumer complaint narrative\n"

FILES = {
    "first.csv": HEADER
    + "1,2024-03-05,Card,Acme,Web,Charged twice\n"
    + "2,not a date,Card,Acme,Web,Lost payment\n"
    + "3,2024-04-06,Loan,Bolt,Fax,\n"
    + '4,2024-04-06,Loan,Bolt,Fax,"Rate raised,\nno notice",spare\n',
    "second.csv": HEADER
    + "1,2024-03-05,Other,Acme,Phone,Charged twice\n5,2024-04-06,Loan,Bolt,,   \n",
}


def write_inbox_files(inbox, files=FILES):
    for name, content in files.items():
        (inbox / name).write_text(content)
    return str(inbox)

"""A small hand-made month of sales: four CSV exports with every ledger quirk.

All names, numbers and amounts are made up for the tests.
"""

SALES_REPORT_CSV = """Year,Prd.,Type,Date,Transaction Number,Location,Salesprsn,Quantity,Sales Amount,Sales Returns,Cost of Sales,Percent
Customer Number:,C001,,Alpha Ltd,,,,,,,,
HWD/100,Laptop,,,,,,,,,,
2020,11,IN,02/11/2020,IN00000010001,118ENT,ANN,1,"6,000.00",0.00,0.00,0
2020,11,IN,02/11/2020,IN00000010001,118ENT,ANN,1,"6,000.00",0.00,0.00,0
2020,11,IN,3/11/2020,IN00000010002,SCBYO,BOB,2,"8,000.00",0.00,0.00,0
2020,11,CN,03/11/2020,CN00000000042,SCBYO,BOB,-1,0.00,"4,000.00",0.00,0
2019,11,IN,02/11/2019,IN00000010000,SCBYO,BOB,1,500.00,0.00,0.00,0
LAB/001,Setup,,,,,,,,,,
2020,11,IN,02/11/2020,IN00000010001,118ENT,ANN,1,"3,000.00",0.00,0.00,0
ACC/200,Cable,,,,,,,,,,
2020,11,IN,02/11/2020,IN00000010001,118ENT,ANN,,"1,000.00",0.00,0.00,0
Customer Total:,,,,,,,,"24,500.00","4,000.00",0.00,0
,,,,,,,,,,,
Customer Number:,C002,,Beta Ltd,,,,,,,,
2020,11,IN,03/11/2020,IN00000010003,RET118,,1,800.00,0.00,0.00,0
HWD/100,Laptop,,,,,,,,,,
2020,11,IN,04/11/2020,IN00000010004,HQ,CAT,1,"1,600.00",0.00,0.00,0
Customer Total:,,,,,,,,"2,400.00",0.00,0.00,0
"""

FX_RATES_CSV = """Date,Scrate
02/11/2020,100
03/11/2020,80
03/11/2020,80
"""

USD_INVOICES_CSV = """Inv_num,Date,Location,Acc_num,usd
10001,02/11/2020,BYO,C001,229.00
10001,02/11/2020,BYO,C001,458.00
"""

PRODUCT_COSTS_CSV = """Product_id,real_cost
HWD/100,50
LAB/001,15
HWD/100,70
"""

# Expected full ledger: (txn, account, product, location, currency, income,
# line_income, real_cost, gross_profit, vat).
EXPECTED_FULL = [
    (10001, "C001", "HWD/100", "RET118", "USD", 200.0, 120.0, 70.0, 50.0, 17.4),
    (10002, "C001", "HWD/100", "SCBYO", "RTGS", 100.0, 100.0, 70.0, 30.0, 1160.0),
    (42, "C001", "HWD/100", "SCBYO", "RTGS", 0.0, -50.0, 70.0, 0.0, 0.0),
    (10001, "C001", "LAB/001", "RET118", "USD", 200.0, 60.0, 0.0, 60.0, 8.7),
    (10003, "C002", "ACC/200", "RET118", "RTGS", 10.0, 10.0, None, None, 116.0),
    (10004, "C002", "HWD/100", "HQ", "RTGS", None, None, 70.0, None, 232.0),
]

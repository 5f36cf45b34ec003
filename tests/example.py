"""Seven synthetic payments that cover the edge cases of all seven metrics."""

LINES = [
    "1/2/09 6:17,P1,600,Visa,ann,Madrid,11,x,40.4,-3.7,Cinema",
    "1/1/09 0:00,P1,500,Visa,ann ,madrid,11,x,40.4,-3.7,Rent",
    "1/30/09 0:00,P1,700,Amex,bob,Paris,12,x,48.8,2.3,Restaurant",
    "1/29/09 23:59,P2,700,Amex,bob,Paris,12,x,48.8,2.3,Car Insurace",
    "2/1/09 10:00,P2,900.5,Visa,ann,Madrid,13,x,40.4,-3.7,Car Insurance",
    "1/2/09 6:17,P1,600,Visa,ann,Madrid,11,x,40.4,-3.7,Cinema",
    "1/10/09 5:00,P3,50,Diners,cid,,14,x,0,0,Sports",
]

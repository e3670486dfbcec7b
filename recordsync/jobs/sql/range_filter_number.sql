SELECT id, stage, amount FROM opportunities WHERE stage IN ('Won', 'Proposal') AND amount >= 5000 AND amount < 25000

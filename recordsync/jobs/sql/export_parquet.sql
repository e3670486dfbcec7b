SELECT * FROM opportunities WHERE stage = 'Won'

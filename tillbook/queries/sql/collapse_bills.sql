-- uses: bills
SELECT number, began AS date, total::DOUBLE AS totalAmount FROM bills

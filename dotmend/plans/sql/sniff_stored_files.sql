SELECT location, rpad(hex(content), 16, '0') AS header, detected AS extension FROM stored

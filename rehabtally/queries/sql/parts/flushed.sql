if($1 < 1e-300, 0::DOUBLE, $1)

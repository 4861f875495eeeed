{{examples}}
